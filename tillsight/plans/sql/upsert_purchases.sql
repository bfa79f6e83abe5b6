SELECT * FROM payments ANTI JOIN purchases USING (transaction_id)
UNION ALL
SELECT incoming.* REPLACE (coalesce(payments.anomaly_injected, 0) AS anomaly_injected)
FROM ($build_payment_store) AS incoming LEFT JOIN payments USING (transaction_id)
