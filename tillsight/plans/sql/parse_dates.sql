SELECT * REPLACE ($purchase_date AS transaction_date) FROM purchases
