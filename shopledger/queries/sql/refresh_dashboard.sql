-- uses: kpi_summary, monthly_revenue, monthly_orders, monthly_aov, sales
SELECT 'card' AS visual, unnest(['Revenue', 'Orders', 'Customers', 'AOV']) AS label,
       unnest([revenue, num_orders, num_customers, aov]) AS value
FROM kpi_summary
UNION ALL SELECT 'revenue_by_month', * FROM monthly_revenue
UNION ALL SELECT 'orders_by_month', * FROM monthly_orders
UNION ALL SELECT 'aov_by_month', * FROM monthly_aov
UNION ALL SELECT 'revenue_by_category', replace(category, '_', ' '), sum(price)::DOUBLE
FROM sales JOIN shop_products USING (product_id)
GROUP BY ALL
