SELECT transaction_date, category, count(*) AS transaction_count, round(sum(total_amount), 2) AS revenue
FROM ($priced_purchases)
WHERE status = 'Completed'
GROUP BY ALL
