WITH months AS (
    SELECT category, date_trunc('month', transaction_date)::DATE AS month_start, sum(micros) AS micros
    FROM ($completed)
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.category,
    this.month_start,
    this.micros / 1e6 AS revenue,
    100 * (this.micros - month_ago.micros) / nullif(month_ago.micros, 0) AS mom_growth_pct,
    100 * (this.micros - year_ago.micros) / nullif(year_ago.micros, 0) AS yoy_growth_pct
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.category IS NOT DISTINCT FROM this.category
    AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.category IS NOT DISTINCT FROM this.category
    AND year_ago.month_start = this.month_start - INTERVAL 1 YEAR
