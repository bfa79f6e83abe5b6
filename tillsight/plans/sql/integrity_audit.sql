WITH checks AS (
    SELECT unnest([
        'null_customer', 'null_product', 'null_date', 'null_amount', 'unknown_customer', 'unknown_product',
        'unknown_status', 'before_join', 'amount_mismatch'
    ]) AS check_name
),
findings AS (
    SELECT transaction_id, micros, unnest([
        CASE WHEN paid.customer_id IS NULL THEN 'null_customer' END,
        CASE WHEN paid.product_id IS NULL THEN 'null_product' END,
        CASE WHEN transaction_date IS NULL THEN 'null_date' END,
        CASE WHEN total_amount IS NULL THEN 'null_amount' END,
        CASE WHEN paid.customer_id IS NOT NULL AND customers.customer_id IS NULL THEN 'unknown_customer' END,
        CASE WHEN paid.product_id IS NOT NULL AND products.product_id IS NULL THEN 'unknown_product' END,
        CASE WHEN (status IN ('Completed', 'Failed', 'Refunded', 'Pending')) IS NOT TRUE THEN 'unknown_status' END,
        CASE WHEN transaction_date < join_date THEN 'before_join' END,
        CASE WHEN abs(micros - quantity * round(paid.unit_price * 1e6)) > 5000 THEN 'amount_mismatch' END
    ]) AS check_name
    FROM ($all_payments) AS paid
    LEFT JOIN customers ON paid.customer_id = customers.customer_id
    LEFT JOIN products ON paid.product_id = products.product_id
)
SELECT check_name, count(transaction_id) AS failing_rows, coalesce(sum(micros) / 1e6, 0) AS failing_amount
FROM checks LEFT JOIN findings USING (check_name)
GROUP BY ALL
