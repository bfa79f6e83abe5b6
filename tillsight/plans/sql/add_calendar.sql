SELECT
    *,
    year(transaction_date)::INTEGER AS year,
    month(transaction_date)::INTEGER AS month,
    dayname(transaction_date) AS day_of_week
FROM ($parse_dates)
