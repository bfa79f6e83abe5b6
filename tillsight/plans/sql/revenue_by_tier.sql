SELECT
    customer_tier,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS total_transactions,
    $rounded_sum AS total_revenue,
    $rounded_mean AS avg_transaction_value,
    round(sum(micros) / customer_count / 1e4) / 100 AS revenue_per_customer
FROM ($completed) JOIN customers USING (customer_id)
GROUP BY customer_tier
