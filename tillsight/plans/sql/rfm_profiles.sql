SELECT buyers.*, customer_tier, country FROM ($rfm_features) AS buyers LEFT JOIN customers USING (customer_id)
