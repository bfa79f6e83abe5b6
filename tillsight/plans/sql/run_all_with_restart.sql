WITH stored AS ($priced_purchases), completed AS (SELECT * FROM stored WHERE status = 'Completed')
SELECT 'transactions' AS output, count(*) AS row_count, coalesce(sum(total_amount), 0) AS amount_total FROM stored
UNION ALL SELECT 'customers', count(*), NULL FROM customers
UNION ALL SELECT 'products', count(*), NULL FROM products
UNION ALL SELECT unnest(['anomaly_results', 'dashboard']), count(*), coalesce(sum(total_amount), 0) FROM completed
UNION ALL
SELECT 'customer_segments', count(DISTINCT customer_id), coalesce(sum(total_amount), 0)
FROM completed
WHERE customer_id IS NOT NULL
