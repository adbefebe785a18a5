-- uses: usable_messages
WITH moments(as_of) AS (
    FROM generate_series(TIMESTAMP '2017-02-01', TIMESTAMP '2018-03-01', INTERVAL 1 MONTH)
), winners AS (
    SELECT as_of, order_id, order_status
    FROM moments JOIN usable_messages ON changed_at < as_of AND received_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, order_id ORDER BY changed_at DESC, message_id DESC
    ) = 1
), counted AS (
    SELECT as_of, order_id, order_date,
           (SELECT sum(price) FROM shop_order_items i WHERE i.order_id = o.order_id) AS amount
    FROM moments
    JOIN shop_orders o ON order_date < as_of
    LEFT JOIN winners w USING (as_of, order_id)
    WHERE year(order_date) = 2017 AND coalesce(w.order_status, o.order_status) = 'delivered'
)
SELECT as_of, strftime(order_date, '%Y-%m') AS order_month,
       sum(amount)::DOUBLE AS monthly_revenue, count(order_id) AS num_orders,
       sum(amount)::DOUBLE / count(DISTINCT (order_id, order_date)) FILTER (amount IS NOT NULL)
           AS avg_order_value
FROM counted
GROUP BY ALL
