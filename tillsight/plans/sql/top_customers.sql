SELECT * FROM ($lifetime_values) ORDER BY lifetime_value DESC NULLS LAST, customer_id LIMIT 20
