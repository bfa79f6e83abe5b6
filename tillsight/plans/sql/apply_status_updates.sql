SELECT transaction_id, status AS original_status, status_now AS status, changed_at FROM ($status_now)
