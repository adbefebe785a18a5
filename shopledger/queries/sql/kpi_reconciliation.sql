-- uses: sales
SELECT report, order_month,
       coalesce(sum(price), 0)::DOUBLE AS revenue,
       coalesce(sum(price) FILTER (matches = 0), 0)::DOUBLE AS lost_revenue,
       coalesce(sum(price * greatest(matches - 1, 0)), 0)::DOUBLE AS repeated_revenue,
       coalesce(sum(price * matches), 0)::DOUBLE AS report_revenue,
       coalesce(sum(price * matches), 0) = coalesce(sum(price), 0) AS consistent
FROM (
    SELECT 'category' AS report, order_month, price::DECIMAL(38, 2) AS price,
           (SELECT count(*) FROM shop_products p WHERE p.product_id = sales.product_id) AS matches
    FROM sales
    UNION ALL
    SELECT 'state', order_month, price,
           (SELECT count(*) FROM shop_customers c WHERE c.customer_id = sales.customer_id)
    FROM sales
)
GROUP BY ALL
