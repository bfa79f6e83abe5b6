WITH layouts (feed, header, kinds) AS (
    VALUES
        (
            'payments',
            'transaction_id,customer_id,product_id,transaction_date,quantity,payment_method,status,'
                || 'unit_price,category,merchant,total_amount,anomaly_injected,year,month,day_of_week',
            ['text', 'text', 'text', 'date', 'long', 'text', 'text', 'double', 'text', 'text', 'double',
                'int', 'int', 'int', 'text']
        ),
        ('customers', 'customer_id,country,customer_tier,join_date', ['text', 'text', 'text', 'date']),
        ('products', 'product_id,category,unit_price,merchant', ['text', 'text', 'double', 'text'])
),
split AS (
    SELECT
        *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces,
        [nullif(CASE WHEN p[1] = '"' THEN replace(p[2:-2], '""', '"') ELSE p END, '') FOR p IN pieces] AS f
    FROM csv_lines JOIN layouts USING (feed)
),
unreadable AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(f) AS value, unnest(kinds) AS kind FROM split)
    WHERE value IS NOT NULL AND CASE kind
        WHEN 'date' THEN value >= '0001' AND strftime(try_strptime(value, '%Y-%m-%d'), '%Y-%m-%d') = value
        WHEN 'long' THEN value SIMILAR TO '-?[0-9]+' AND TRY_CAST(value AS BIGINT) IS NOT NULL
        WHEN 'int' THEN value SIMILAR TO '-?[0-9]+' AND TRY_CAST(value AS INTEGER) IS NOT NULL
        WHEN 'double' THEN value SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND isfinite(TRY_CAST(value AS DOUBLE))
        ELSE true
    END IS NOT TRUE
)
SELECT
    line_id, feed, file_name, f,
    CASE
        WHEN line_text IN ('', header) THEN 'skipped'
        WHEN array_to_string(pieces, ',') <> line_text OR len(pieces) <> len(kinds) THEN 'malformed'
        WHEN f[1] IS NULL THEN 'missing_id'
        WHEN line_id IN (FROM unreadable) THEN 'bad_value'
        ELSE 'accepted'
    END AS verdict
FROM split
