SELECT
    transaction_id, customer_id, product_id, day AS transaction_date, quantity, payment_method, status,
    price AS unit_price, category, merchant, round(quantity * price, 2) AS total_amount, 0 AS anomaly_injected,
    year(day)::INTEGER AS year, month(day)::INTEGER AS month, dayname(day) AS day_of_week, received_at
FROM (
    SELECT DISTINCT *, $purchase_date AS day, $clamped_price AS price
    FROM purchases LEFT JOIN products USING (product_id)
)
