-- uses: order_sheet
SELECT customer_state, sum(order_value)::DOUBLE AS revenue,
       count(*) AS num_orders, revenue / count(order_value) AS aov
FROM order_sheet
GROUP BY customer_state
ORDER BY revenue DESC NULLS LAST, customer_state NULLS FIRST
