SELECT
    count(*) AS transaction_count,
    count(*) FILTER (status = 'Completed') AS completed_count,
    count(*) FILTER (anomaly_injected = 1) AS injected_count,
    (SELECT count(*) FROM customers) AS customer_count,
    (SELECT count(*) FROM products) AS product_count
FROM payments
