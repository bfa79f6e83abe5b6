SELECT
    transaction_id, customer_id, total_amount, quantity,
    CASE WHEN customer_id IS NOT NULL THEN avg(micros) OVER customer / 1e6 END AS customer_avg_amount,
    CASE WHEN customer_id IS NOT NULL THEN count(*) OVER customer END AS customer_txn_count,
    total_amount / nullif(customer_avg_amount, 0) AS amount_vs_customer_avg
FROM ($completed)
WINDOW customer AS (PARTITION BY customer_id)
