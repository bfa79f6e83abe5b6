SELECT * EXCLUDE (line_id) FROM ($handed_off_payments)
