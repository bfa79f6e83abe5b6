SELECT
    customer_id,
    transaction_date,
    count(*) AS payment_count,
    count(*) FILTER (status = 'Failed') AS failed_count,
    count(DISTINCT merchant) AS merchant_count,
    sum(micros) / 1e6 AS total_amount,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS history_share_pct
FROM ($all_payments)
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY customer_id, transaction_date
QUALIFY payment_count >= 2
