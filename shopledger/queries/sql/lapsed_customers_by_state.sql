-- uses: scoped_orders
SELECT customer_state, count(*) AS num_customers
FROM shop_customers
JOIN (
    SELECT customer_id FROM scoped_orders WHERE quarter(order_date) <= 2
    EXCEPT
    SELECT customer_id FROM scoped_orders WHERE quarter(order_date) > 2
) USING (customer_id)
GROUP BY ALL
ORDER BY num_customers DESC, customer_state NULLS FIRST
