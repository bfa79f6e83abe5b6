SELECT
    customer_id,
    avg(micros) / 1e6 AS customer_avg_amount,
    count(*) AS customer_txn_count,
    coalesce(sum(micros) / 1e6, 0) AS customer_total_spend
FROM ($completed)
WHERE customer_id IS NOT NULL
GROUP BY ALL
