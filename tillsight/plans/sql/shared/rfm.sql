SELECT
    customer_id,
    ((SELECT max(transaction_date) FROM completed) - max(transaction_date))::INTEGER AS recency,
    count(*) AS frequency,
    coalesce(sum(micros) / 1e6, 0) AS monetary,
    avg(micros) / 1e6 AS avg_order,
    count(DISTINCT category) AS categories_purchased
FROM completed
WHERE customer_id IS NOT NULL
GROUP BY customer_id
