WITH filled (customer_id, recency_z, frequency_z, monetary_z, avg_order_z, categories_z) AS (
    SELECT customer_id, coalesce(COLUMNS(* EXCLUDE (customer_id)), 0) FROM ($rfm_features)
)
SELECT customer_id, $standard_scores FROM filled
