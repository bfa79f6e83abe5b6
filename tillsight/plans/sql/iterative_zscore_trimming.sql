WITH RECURSIVE kept (round_number, amount) AS (
    SELECT 1, total_amount FROM payments WHERE status = 'Completed' AND total_amount IS NOT NULL
    UNION ALL
    SELECT round_number + 1, amount
    FROM (
        SELECT *, abs(round((amount - avg(amount) OVER ()) / nullif(stddev_pop(amount) OVER (), 0), 2)) > 3 AS outlying
        FROM kept
    )
    WHERE round_number <= 50
    QUALIFY NOT outlying AND bool_or(outlying) OVER ()
)
SELECT
    round_number,
    count(*) AS kept_count,
    avg(amount) AS mean_amount,
    stddev_pop(amount) AS stddev_amount,
    coalesce(count(*) - lead(count(*)) OVER (ORDER BY round_number), 0) AS removed_count
FROM kept
GROUP BY round_number
QUALIFY round_number <= 50
