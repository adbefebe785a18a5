-- The percentage is rounded half up in whole numbers.
SELECT *, (20000 * num_orders // sum(num_orders) OVER () + 1) // 2 / 100 AS pct_orders
FROM (
    SELECT order_status, count(DISTINCT order_id) AS num_orders,
           sum(price)::DOUBLE AS non_delivered_value
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE year(order_date) = 2017 AND order_status <> 'delivered'
    GROUP BY ALL
)
ORDER BY non_delivered_value DESC NULLS LAST, order_status
