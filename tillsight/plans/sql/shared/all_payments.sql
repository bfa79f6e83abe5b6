SELECT *, $micros AS micros FROM payments
