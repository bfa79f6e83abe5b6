WITH completed AS ($completed)
SELECT
    products.category,
    count(*) AS total_transactions,
    sum(micros) / 1e6 AS total_revenue,
    $rounded_mean AS avg_transaction_value,
    round(10000 * sum(micros) / (SELECT nullif(sum(micros), 0) FROM completed)) / 100 AS revenue_share_pct
FROM completed JOIN products USING (product_id)
GROUP BY products.category
