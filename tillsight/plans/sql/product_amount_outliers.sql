SELECT
    transaction_id, product_id, total_amount,
    avg(total_amount) OVER same_product AS product_mean,
    stddev_pop(total_amount) OVER same_product AS product_stddev,
    (total_amount - product_mean) / nullif(product_stddev, 0) AS z_score
FROM payments
WHERE status = 'Completed' AND product_id IS NOT NULL AND total_amount IS NOT NULL
WINDOW same_product AS (PARTITION BY product_id)
QUALIFY abs(round(z_score, 2)) > 3 AND min(total_amount) OVER same_product < max(total_amount) OVER same_product
