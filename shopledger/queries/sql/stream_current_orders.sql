-- uses: winning_messages
SELECT order_id, customer_id, order_date, order_status, changed_at FROM winning_messages
UNION ALL
SELECT *, NULL FROM shop_orders ANTI JOIN winning_messages USING (order_id)
