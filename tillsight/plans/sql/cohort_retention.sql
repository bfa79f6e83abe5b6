WITH members AS (
    SELECT
        customer_id,
        date_trunc('month', join_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
    WHERE join_date IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since_join,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    100 * active_customers / cohort_size AS retention_pct,
    sum(micros) / 1e6 AS revenue
FROM ($completed) JOIN members USING (customer_id)
WHERE transaction_date IS NOT NULL
GROUP BY cohort_month, months_since_join, cohort_size
