SELECT dimension, item, count(*) AS estimated_count
FROM (
    SELECT
        unnest(['customer_id', 'product_id', 'merchant']) AS dimension,
        unnest([customer_id, product_id, merchant]) AS item
    FROM payments
)
WHERE item IS NOT NULL
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM payments)
