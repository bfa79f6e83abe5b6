SELECT day_of_week, count(*) AS total_transactions, $rounded_sum AS total_revenue, $rounded_mean AS avg_order_value
FROM ($completed)
GROUP BY ALL
