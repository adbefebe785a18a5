-- uses: repeat_customers, top_customers, lapsed_customers_by_state, aov_growth_customers
-- uses: last_month_growth_customers, dominant_category_customers
SELECT 'repeat_customers' AS report, customer_type AS subject, NULL::TEXT AS detail,
       unnest(['num_customers', 'pct_customers']) AS measure,
       unnest([num_customers, pct_customers]) AS value
FROM repeat_customers
UNION ALL SELECT 'top_customers', customer_id, NULL, 'total_revenue', total_revenue
FROM top_customers
UNION ALL SELECT 'lapsed_customers_by_state', customer_state, NULL, 'num_customers', num_customers
FROM lapsed_customers_by_state
UNION ALL SELECT 'aov_growth_customers', customer_id, NULL,
                 unnest(['avg_order_value_h1', 'avg_order_value_h2']),
                 unnest([avg_order_value_h1, avg_order_value_h2])
FROM aov_growth_customers
UNION ALL SELECT 'last_month_growth_customers', customer_id, last_active_month,
                 unnest(['last_active_month_revenue', 'prev_month_revenue']),
                 unnest([last_active_month_revenue, prev_month_revenue])
FROM last_month_growth_customers
UNION ALL SELECT 'dominant_category_customers', customer_id, top_category,
                 unnest(['top_category_revenue', 'total_revenue', 'pct_of_total']),
                 unnest([top_category_revenue, total_revenue, pct_of_total])
FROM dominant_category_customers
