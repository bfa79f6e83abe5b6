SELECT * EXCLUDE (unit_price, anomaly_injected, year, month, day_of_week) FROM ($priced_purchases)
