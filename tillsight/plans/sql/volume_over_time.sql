SELECT
    grain,
    date_trunc(grain, transaction_date)::DATE AS period_start,
    count(*) AS transaction_count,
    sum(micros) / 1e6 AS total_amount
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ($completed))
WHERE transaction_date IS NOT NULL
GROUP BY ALL
