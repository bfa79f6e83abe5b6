WITH days AS (
    SELECT payment_method, transaction_date, count(*) AS attempts, count(*) FILTER (status = 'Failed') AS failed
    FROM payments
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(failed) OVER four_weeks / sum(attempts) OVER four_weeks AS baseline_rate,
    (failed / attempts - baseline_rate) / nullif(sqrt(baseline_rate * (1 - baseline_rate) / attempts), 0) AS z_score,
    CASE WHEN round(z_score, 2) > 3 THEN 1 ELSE 0 END AS is_alert
FROM days
WINDOW four_weeks AS (
    PARTITION BY payment_method ORDER BY transaction_date
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
