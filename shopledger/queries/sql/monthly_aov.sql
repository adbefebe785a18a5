-- uses: sales
SELECT order_month,
       sum(price)::DOUBLE / count(DISTINCT (order_id, order_date)) FILTER (price IS NOT NULL)
           AS avg_order_value
FROM sales
GROUP BY ALL
ORDER BY ALL
