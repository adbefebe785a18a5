-- uses: winning_messages
SELECT strftime(order_date, '%Y-%m') AS order_month,
       count(order_id) FILTER (counted) AS orders_before,
       count(order_id) FILTER (counts) AS orders_after,
       coalesce(sum(amount) FILTER (counted), 0)::DOUBLE AS revenue_before,
       coalesce(sum(amount) FILTER (counts), 0)::DOUBLE AS revenue_after
FROM (
    SELECT order_id, o.order_date, o.order_status = 'delivered' AS counted,
           coalesce(w.order_status, o.order_status) = 'delivered' AS counts,
           (SELECT sum(price) FROM shop_order_items i WHERE i.order_id = o.order_id) AS amount
    FROM shop_orders o LEFT JOIN winning_messages w USING (order_id)
)
WHERE year(order_date) = 2017 AND (counted OR counts)
GROUP BY ALL
