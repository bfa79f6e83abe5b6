SELECT
    category, country, year,
    grouping(category) = 1 AS all_categories,
    grouping(country) = 1 AS all_countries,
    grouping(year) = 1 AS all_years,
    count(*) AS transaction_count,
    sum(micros) / 1e6 AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM ($completed) LEFT JOIN customers USING (customer_id)
GROUP BY CUBE (category, country, year)
HAVING count(*) > 0
