SELECT *, round((total_amount - avg(total_amount) OVER ()) / nullif(stddev_pop(total_amount) OVER (), 0), 2) AS z_score
FROM payments
WHERE status = 'Completed'
