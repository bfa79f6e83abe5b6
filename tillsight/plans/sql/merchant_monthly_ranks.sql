WITH months AS (
    SELECT
        products.merchant,
        date_trunc('month', transaction_date)::DATE AS month_start,
        coalesce($rounded_sum, 0) AS total_revenue
    FROM ($all_payments) JOIN products USING (product_id)
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY total_revenue DESC))::INTEGER AS revenue_rank FROM months
)
SELECT this.*, month_ago.revenue_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS month_ago
    ON month_ago.merchant IS NOT DISTINCT FROM this.merchant
    AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
