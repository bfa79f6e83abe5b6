WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER in_order + INTERVAL 10 MINUTE AS starts_run
    FROM (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY received_at)
),
runs AS (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY customer_id ORDER BY received_at) AS run FROM marked)
SELECT
    customer_id,
    min(received_at) AS burst_start,
    max(received_at) AS burst_end,
    count(*) AS purchase_count,
    count(*) FILTER (status = 'Failed') AS failed_count
FROM runs
GROUP BY customer_id, run
HAVING count(*) >= 2
