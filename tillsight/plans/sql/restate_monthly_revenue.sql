SELECT
    year,
    month,
    count(*) FILTER (counted) AS transactions_before,
    coalesce(round(sum(micros) FILTER (counted) / 1e4) / 100, 0) AS revenue_before,
    count(*) FILTER (counts) AS transactions_after,
    coalesce(round(sum(micros) FILTER (counts) / 1e4) / 100, 0) AS revenue_after,
    bool_or(counted <> counts) AS restated
FROM (
    SELECT *, (status = 'Completed') IS TRUE AS counted, (status_now = 'Completed') IS TRUE AS counts
    FROM ($status_now)
)
WHERE counted OR counts
GROUP BY ALL
