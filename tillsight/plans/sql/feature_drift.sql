WITH new AS (
    SELECT
        date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start,
        total_amount, quantity, customer_avg_amount, customer_txn_count,
        total_amount / nullif(customer_avg_amount, 0) AS amount_vs_customer_avg
    FROM ($priced_purchases) LEFT JOIN ($customer_baselines) USING (customer_id)
    WHERE status = 'Completed'
),
observed AS (
    UNPIVOT (
        SELECT month_start, coalesce(COLUMNS(* EXCLUDE month_start), 0)::VARCHAR::DECIMAL(38, 6)
        FROM (FROM new UNION ALL BY NAME SELECT * EXCLUDE (transaction_id, customer_id) FROM ($anomaly_features))
    ) ON COLUMNS(* EXCLUDE month_start) INTO NAME feature VALUE value
),
ranked AS (
    SELECT
        feature, value,
        row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
        count(*) OVER (PARTITION BY feature) AS n
    FROM observed
    WHERE month_start IS NULL
),
deciles AS (
    SELECT feature, list(DISTINCT value) AS edges, (count(DISTINCT value) + 1)::INTEGER AS bin_count
    FROM ranked
    WHERE list_contains([(j * n + 9) // 10 FOR j IN range(1, 10)], place)
    GROUP BY feature
),
counted AS (
    SELECT month_start, feature, bin_count, count(*) AS n, histogram(len([e FOR e IN edges IF e < value])) AS by_bin
    FROM observed JOIN deciles USING (feature)
    GROUP BY ALL
),
shares AS (
    SELECT month_start, feature, bin_count, n, bin, (coalesce(by_bin[bin], 0) + 0.5) / (n + 0.5 * bin_count) AS share
    FROM (SELECT *, unnest(range(bin_count)) AS bin FROM counted)
)
SELECT q.month_start, feature, q.n AS new_rows, bin_count, sum((q.share - p.share) * ln(q.share / p.share)) AS psi
FROM shares AS q JOIN shares AS p USING (feature, bin_count, bin)
WHERE q.month_start IS NOT NULL AND p.month_start IS NULL
GROUP BY ALL
