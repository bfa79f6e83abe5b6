SELECT * REPLACE (coalesce(total_amount, 0) AS total_amount, coalesce(quantity, 0) AS quantity) FROM payments
