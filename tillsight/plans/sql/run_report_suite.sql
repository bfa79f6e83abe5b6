SELECT 'revenue_by_category' AS report, count(*) AS row_count, sum(total_revenue) AS amount_total
FROM ($revenue_by_category)
UNION ALL SELECT 'monthly_revenue', count(*), sum(monthly_revenue) FROM ($monthly_revenue)
UNION ALL SELECT 'top_customers', count(*), sum(lifetime_value) FROM ($top_customers)
UNION ALL SELECT 'payment_method_performance', count(*), sum(total_volume) FROM ($payment_method_performance)
UNION ALL SELECT 'zscore_outliers', count(*), sum(total_amount) FROM ($zscore_outliers)
UNION ALL SELECT 'revenue_by_country', count(*), sum(total_revenue) FROM ($revenue_by_country)
UNION ALL SELECT 'merchant_performance', count(*), sum(total_revenue) FROM ($merchant_performance)
UNION ALL SELECT 'revenue_by_tier', count(*), sum(total_revenue) FROM ($revenue_by_tier)
UNION ALL SELECT 'weekday_patterns', count(*), sum(total_revenue) FROM ($weekday_patterns)
UNION ALL SELECT 'unsuccessful_transactions', count(*), sum(total_value) FROM ($unsuccessful_transactions)
