WITH filled (transaction_id, amount_z, quantity_z, customer_avg_z, customer_count_z, ratio_z) AS (
    SELECT transaction_id, coalesce(COLUMNS(* EXCLUDE (transaction_id, customer_id)), 0) FROM ($anomaly_features)
)
SELECT transaction_id, $standard_scores FROM filled
