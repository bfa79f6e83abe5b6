SELECT
    status_now AS status, payment_method, count(*) AS transaction_count, coalesce(sum(micros) / 1e6, 0) AS total_value
FROM ($status_now)
GROUP BY status_now, payment_method
