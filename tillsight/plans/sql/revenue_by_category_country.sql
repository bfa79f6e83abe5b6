SELECT category, country, count(*) AS transaction_count, sum(micros) / 1e6 AS total_revenue
FROM ($completed) LEFT JOIN customers USING (customer_id)
GROUP BY ALL
