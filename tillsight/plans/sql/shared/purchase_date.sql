CASE
    WHEN transaction_date >= '0001' AND transaction_date IN (
        strftime(try_strptime(transaction_date, '%Y-%m-%d'), '%Y-%m-%d'),
        strftime(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
    ) THEN TRY_CAST(transaction_date[:10] AS DATE)
END
