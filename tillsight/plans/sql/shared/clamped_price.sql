CASE WHEN unit_price < 1.99 THEN 1.99 WHEN unit_price > 999.99 THEN 999.99 ELSE unit_price END
