WITH incoming AS (
    SELECT DISTINCT ON (f[1])
        f[1] AS product_id, f[2] AS category, TRY_CAST(f[3] AS DOUBLE) AS unit_price, f[4] AS merchant
    FROM ($judged_lines)
    WHERE feed = 'products' AND verdict = 'accepted'
    ORDER BY line_id DESC
)
SELECT * REPLACE ($clamped_price AS unit_price), unit_price IS DISTINCT FROM $clamped_price AS price_clamped
FROM (SELECT * FROM products ANTI JOIN incoming USING (product_id) UNION ALL SELECT * FROM incoming)
