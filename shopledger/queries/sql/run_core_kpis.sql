-- uses: total_revenue, monthly_revenue, monthly_orders, category_revenue, monthly_aov
-- uses: non_delivered_by_status
SELECT 'total_revenue' AS report, 'all' AS label, 'total_revenue' AS measure,
       total_revenue AS value
FROM total_revenue
UNION ALL SELECT 'monthly_revenue', order_month, 'monthly_revenue', monthly_revenue
FROM monthly_revenue
UNION ALL SELECT 'monthly_orders', order_month, 'num_orders', num_orders FROM monthly_orders
UNION ALL SELECT 'category_revenue', category, 'category_revenue', category_revenue
FROM category_revenue
UNION ALL SELECT 'monthly_aov', order_month, 'avg_order_value', avg_order_value FROM monthly_aov
UNION ALL SELECT 'non_delivered_by_status', order_status,
                 unnest(['num_orders', 'non_delivered_value', 'pct_orders']),
                 unnest([num_orders, non_delivered_value, pct_orders])
FROM non_delivered_by_status
