SELECT status, payment_method, count(*) AS transaction_count, $rounded_sum AS total_value, $rounded_mean AS avg_value
FROM ($all_payments)
WHERE status IN ('Failed', 'Refunded', 'Pending')
GROUP BY ALL
