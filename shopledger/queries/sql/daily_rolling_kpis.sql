-- uses: scoped_orders, sales
SELECT order_day,
       (SELECT coalesce(sum(price), 0) FROM sales
        WHERE order_date::DATE = order_day)::DOUBLE AS revenue,
       (SELECT count(order_id) FROM scoped_orders WHERE order_date::DATE = order_day) AS num_orders,
       (SELECT coalesce(sum(price), 0) FROM sales
        WHERE order_date::DATE BETWEEN order_day - 6 AND order_day)::DOUBLE AS revenue_7d,
       (SELECT coalesce(sum(price), 0) FROM sales
        WHERE order_date::DATE <= order_day)::DOUBLE AS revenue_ytd,
       (SELECT count(DISTINCT customer_id) FROM scoped_orders
        WHERE order_date::DATE BETWEEN order_day - 27 AND order_day) AS customers_28d
FROM (SELECT DATE '2017-01-01' + range::INTEGER AS order_day FROM range(365))
