SELECT * EXCLUDE (received_at) FROM ($priced_purchases)
