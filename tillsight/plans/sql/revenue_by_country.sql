SELECT
    country,
    count(*) AS total_transactions,
    $rounded_sum AS total_revenue,
    $rounded_mean AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
FROM ($completed) JOIN customers USING (customer_id)
GROUP BY ALL
