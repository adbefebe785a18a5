-- uses: order_status_history
SELECT from_status, to_status, count(*) AS num_changes,
       list(waited ORDER BY waited)[(count(*) + 1) // 2] AS median_hours,
       list(waited ORDER BY waited)[(9 * count(*) + 9) // 10] AS p90_hours
FROM (
    SELECT order_status AS from_status, date_sub('hour', valid_from, valid_to) AS waited,
           lead(order_status) OVER (PARTITION BY order_id ORDER BY valid_from) AS to_status
    FROM order_status_history
)
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
