WITH completed AS ($completed),
history AS (
    SELECT
        transaction_id,
        count(*) OVER before AS prior_count,
        count(*) OVER month_before AS prior_30d_count,
        avg(micros) OVER before / 1e6 AS prior_avg_amount,
        total_amount / nullif(prior_avg_amount, 0) AS amount_vs_prior_avg,
        (transaction_date - max(transaction_date) OVER before)::INTEGER AS days_since_previous
    FROM completed
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW
        before AS (
            PARTITION BY customer_id ORDER BY transaction_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ),
        month_before AS (
            PARTITION BY customer_id ORDER BY transaction_date
            RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
)
SELECT * FROM (SELECT transaction_id FROM completed) LEFT JOIN history USING (transaction_id)
