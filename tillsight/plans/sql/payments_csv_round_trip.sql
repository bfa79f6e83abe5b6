SELECT * REPLACE (
    nullif(transaction_id, '') AS transaction_id,
    nullif(customer_id, '') AS customer_id,
    nullif(product_id, '') AS product_id,
    nullif(payment_method, '') AS payment_method,
    nullif(status, '') AS status,
    nullif(category, '') AS category,
    nullif(merchant, '') AS merchant,
    nullif(day_of_week, '') AS day_of_week
)
FROM payments
