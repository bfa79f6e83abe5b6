SELECT
    transaction_id, customer_id, product_id, products.category, total_amount, quantity, payment_method,
    transaction_date, z_score
FROM ($scored_amounts) JOIN products USING (product_id)
WHERE z_score NOT BETWEEN -3 AND 3
ORDER BY z_score DESC, transaction_id
LIMIT 50
