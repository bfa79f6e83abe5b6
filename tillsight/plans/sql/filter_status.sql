SELECT * FROM payments WHERE status = 'Completed'
