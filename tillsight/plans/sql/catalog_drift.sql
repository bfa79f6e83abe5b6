WITH compared AS (
    SELECT
        product_id,
        micros,
        sold.unit_price IS DISTINCT FROM today.price AS other_price,
        sold.category IS DISTINCT FROM today.category AS other_category,
        sold.merchant IS DISTINCT FROM today.merchant AS other_merchant,
        other_price OR other_category OR other_merchant AS drifted
    FROM ($all_payments) AS sold
    JOIN (SELECT *, $clamped_price AS price FROM products) AS today USING (product_id)
)
SELECT
    product_id,
    count(*) AS payment_count,
    count(*) FILTER (other_price) AS price_differs,
    count(*) FILTER (other_category) AS category_differs,
    count(*) FILTER (other_merchant) AS merchant_differs,
    sum(micros) FILTER (drifted) / 1e6 AS affected_amount
FROM compared
GROUP BY product_id
HAVING bool_or(drifted)
