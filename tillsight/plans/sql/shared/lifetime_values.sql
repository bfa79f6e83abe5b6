SELECT
    customer_id, country, customer_tier,
    count(*) AS total_orders,
    $rounded_sum AS lifetime_value,
    $rounded_mean AS avg_order_value,
    min(transaction_date) AS first_purchase,
    max(transaction_date) AS last_purchase
FROM ($completed) JOIN customers USING (customer_id)
GROUP BY ALL
