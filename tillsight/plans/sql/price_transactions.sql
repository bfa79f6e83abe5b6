SELECT DISTINCT purchases.*, unit_price, category, merchant, round(quantity * unit_price, 2) AS total_amount
FROM purchases LEFT JOIN ($clip_prices) USING (product_id)
