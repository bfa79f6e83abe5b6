SELECT stored.*, coalesce(newest.status, stored.status) AS status_now, newest.changed_at
FROM ($all_payments) AS stored
LEFT JOIN (
    SELECT DISTINCT ON (transaction_id) *
    FROM status_updates
    WHERE status IS NOT NULL
    ORDER BY changed_at DESC, update_id DESC
) AS newest USING (transaction_id)
