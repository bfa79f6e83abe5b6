SELECT DISTINCT ON (transaction_id) * EXCLUDE (line_id) FROM ($handed_off_payments) ORDER BY line_id DESC
