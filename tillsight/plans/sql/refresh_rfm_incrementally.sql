WITH completed AS (
    SELECT *, $micros AS micros
    FROM (
        SELECT * FROM payments
        UNION ALL SELECT * FROM ($build_payment_store) ANTI JOIN payments USING (transaction_id)
    )
    WHERE status = 'Completed'
)
$rfm
