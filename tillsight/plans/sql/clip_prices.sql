SELECT * REPLACE ($clamped_price AS unit_price) FROM products
