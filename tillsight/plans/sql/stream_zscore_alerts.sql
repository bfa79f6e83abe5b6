WITH history AS (SELECT avg(total_amount) AS mean, nullif(stddev_pop(total_amount), 0) AS deviation FROM ($completed))
SELECT
    transaction_id, customer_id, received_at, total_amount,
    round((total_amount - (SELECT mean FROM history)) / (SELECT deviation FROM history), 2) AS z_score
FROM ($priced_purchases)
WHERE z_score NOT BETWEEN -3 AND 3
