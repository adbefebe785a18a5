-- uses: sales
SELECT customer_id, recency_days, num_orders, amount::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // everyone)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // everyone)::INTEGER AS m_score
FROM (
    SELECT customer_id, (DATE '2018-01-01' - max(order_date)::DATE)::INTEGER AS recency_days,
           count(DISTINCT order_id) AS num_orders, coalesce(sum(price), 0) AS amount,
           count(*) OVER () AS everyone
    FROM sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
