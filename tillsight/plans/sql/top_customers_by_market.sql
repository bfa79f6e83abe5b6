SELECT
    customer_id, country, customer_tier,
    (row_number() OVER market)::INTEGER AS market_rank,
    total_orders, lifetime_value
FROM ($lifetime_values)
WINDOW market AS (PARTITION BY country, customer_tier ORDER BY lifetime_value DESC NULLS LAST, customer_id)
QUALIFY market_rank <= 20
