SELECT *, strftime(order_date, '%Y-%m') AS order_month
FROM shop_orders
WHERE year(order_date) = 2017 AND order_status = 'delivered'
