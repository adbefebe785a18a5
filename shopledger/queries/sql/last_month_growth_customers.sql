-- uses: sales
SELECT customer_id, last_active_month, amounts[-1]::DOUBLE AS last_active_month_revenue,
       amounts[-2]::DOUBLE AS prev_month_revenue
FROM (
    SELECT customer_id, max(order_month) AS last_active_month,
           list(amount ORDER BY order_month) AS amounts
    FROM (SELECT customer_id, order_month, sum(price) AS amount FROM sales GROUP BY ALL)
    GROUP BY ALL
)
WHERE amounts[-1] > amounts[-2]
