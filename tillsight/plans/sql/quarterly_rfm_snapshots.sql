WITH dated AS (SELECT * FROM ($completed) WHERE transaction_date IS NOT NULL),
known_by AS (
    SELECT *, last_day(unnest(generate_series(
        date_trunc('quarter', transaction_date), (SELECT max(transaction_date) FROM dated), INTERVAL 3 MONTH
    )) + INTERVAL 2 MONTH) AS snapshot_date
    FROM dated
    WHERE customer_id IS NOT NULL
)
SELECT
    snapshot_date,
    customer_id,
    (snapshot_date - max(transaction_date))::INTEGER AS recency,
    count(*) AS frequency,
    coalesce(sum(micros) / 1e6, 0) AS monetary,
    avg(micros) / 1e6 AS avg_order,
    count(DISTINCT category) AS categories_purchased
FROM known_by
GROUP BY snapshot_date, customer_id
