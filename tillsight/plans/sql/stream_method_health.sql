SELECT
    to_timestamp((floor(epoch(received_at) / 900) - quarters_back) * 900) AS window_start,
    payment_method,
    count(*) AS attempts,
    count(*) FILTER (status = 'Completed') AS completed,
    count(*) FILTER (status = 'Failed') AS failed,
    100 * completed / attempts AS success_rate_pct
FROM (SELECT DISTINCT *, unnest([0, 1, 2, 3]) AS quarters_back FROM purchases)
GROUP BY window_start, payment_method
