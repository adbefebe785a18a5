SELECT *, order_date::DATE AS order_day, date_trunc('month', order_date)::DATE AS month_start
FROM shop_orders
WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
