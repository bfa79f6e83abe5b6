SELECT
    transaction_id,
    first(transaction_id) OVER same_charge AS original_transaction_id,
    customer_id, transaction_date, product_id, total_amount
FROM payments
WHERE status = 'Completed'
WINDOW same_charge AS (
    PARTITION BY
        customer_id, product_id, transaction_date, quantity, payment_method, unit_price, category, merchant,
        total_amount, anomaly_injected, year, month, day_of_week
    ORDER BY length(transaction_id), transaction_id
)
QUALIFY row_number() OVER same_charge > 1
