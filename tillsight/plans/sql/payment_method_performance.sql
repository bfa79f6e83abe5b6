SELECT
    payment_method,
    count(*) AS total_transactions,
    $rounded_sum AS total_volume,
    $rounded_mean AS avg_transaction_value,
    round(10000 * count(*) FILTER (status = 'Completed') / count(*)) / 100 AS success_rate_pct,
    count(*) FILTER (status = 'Failed') AS failed_transactions
FROM ($all_payments)
GROUP BY ALL
