-- uses: purchases, states
SELECT customer_state, count(DISTINCT customer_id) AS num_customers, count(*) AS num_gaps,
       avg(gap) AS mean_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2]::INTEGER AS median_days,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10]::INTEGER AS p90_days
FROM (
    SELECT customer_id,
           order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS gap
    FROM (SELECT DISTINCT customer_id, order_day FROM purchases)
)
LEFT JOIN states USING (customer_id)
WHERE gap IS NOT NULL
GROUP BY customer_state
