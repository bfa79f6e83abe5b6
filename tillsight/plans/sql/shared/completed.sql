SELECT *, $micros AS micros FROM payments WHERE status = 'Completed'
