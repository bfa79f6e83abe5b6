WITH incoming AS (
    SELECT DISTINCT ON (f[1])
        f[1] AS customer_id, f[2] AS country, f[3] AS customer_tier, TRY_CAST(f[4] AS DATE) AS join_date
    FROM ($judged_lines)
    WHERE feed = 'customers' AND verdict = 'accepted'
    ORDER BY line_id DESC
),
different AS (SELECT * FROM incoming EXCEPT SELECT * FROM customers)
SELECT *, 'unchanged' AS outcome FROM customers ANTI JOIN different USING (customer_id)
UNION ALL SELECT *, 'updated' FROM different SEMI JOIN customers USING (customer_id)
UNION ALL SELECT *, 'inserted' FROM different ANTI JOIN customers USING (customer_id)
