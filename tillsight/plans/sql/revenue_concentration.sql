WITH buyers AS (
    SELECT customer_id, coalesce(sum(micros), 0) AS spend FROM ($completed) WHERE customer_id IS NOT NULL GROUP BY ALL
),
running AS (
    SELECT
        row_number() OVER richest AS customer_count,
        sum(spend) OVER richest / 1e6 AS revenue,
        spend / 1e6 AS min_spend,
        100 * sum(spend) OVER richest / nullif(sum(spend) OVER (), 0) AS revenue_share_pct
    FROM buyers
    WINDOW richest AS (ORDER BY spend DESC, customer_id)
),
cuts AS (
    SELECT range::INTEGER AS top_pct, ((SELECT count(*) FROM buyers) * range + 99) // 100 AS customer_count
    FROM range(1, 101)
)
SELECT * FROM cuts JOIN running USING (customer_count)
