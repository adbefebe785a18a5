-- uses: clean_orders, exact_clean_items
WITH counted AS (
    SELECT *, strftime(order_date, '%Y-%m') AS order_month
    FROM clean_orders
    WHERE year(order_date) = 2017 AND order_status = 'delivered'
)
SELECT order_month, monthly_revenue, num_orders, monthly_revenue / with_items AS avg_order_value
FROM (SELECT order_month, count(order_id) AS num_orders FROM counted GROUP BY ALL)
LEFT JOIN (
    SELECT order_month, sum(price)::DOUBLE AS monthly_revenue,
           count(DISTINCT (order_id, order_date)) AS with_items
    FROM counted JOIN exact_clean_items USING (order_id)
    GROUP BY ALL
) USING (order_month)
ORDER BY order_month
