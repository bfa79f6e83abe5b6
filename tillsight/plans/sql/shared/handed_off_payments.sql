SELECT
    line_id, f[1] AS transaction_id, f[2] AS customer_id, f[3] AS product_id,
    TRY_CAST(f[4] AS DATE) AS transaction_date, TRY_CAST(f[5] AS BIGINT) AS quantity, f[6] AS payment_method,
    f[7] AS status, TRY_CAST(f[8] AS DOUBLE) AS unit_price, f[9] AS category, f[10] AS merchant,
    TRY_CAST(f[11] AS DOUBLE) AS total_amount, TRY_CAST(f[12] AS INTEGER) AS anomaly_injected,
    TRY_CAST(f[13] AS INTEGER) AS year, TRY_CAST(f[14] AS INTEGER) AS month, f[15] AS day_of_week
FROM ($judged_lines)
WHERE feed = 'payments' AND verdict = 'accepted'
