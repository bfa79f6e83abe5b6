SELECT
    customer_id,
    count(*) AS frequency,
    coalesce(sum(micros) / 1e6, 0) AS monetary,
    avg(micros) / 1e6 AS avg_order,
    max(transaction_date) AS last_purchase,
    count(DISTINCT category) AS categories_purchased
FROM ($completed)
WHERE customer_id IS NOT NULL
GROUP BY ALL
