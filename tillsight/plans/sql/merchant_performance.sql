SELECT
    products.merchant,
    count(*) AS total_transactions,
    $rounded_sum AS total_revenue,
    $rounded_mean AS avg_transaction_value,
    count(DISTINCT customer_id) AS unique_customers,
    round(10000 * count(*) FILTER (status = 'Refunded') / count(*)) / 100 AS refund_rate_pct
FROM ($all_payments) JOIN products USING (product_id)
GROUP BY ALL
