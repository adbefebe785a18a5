-- uses: sales
SELECT order_month, sum(price)::DOUBLE AS monthly_revenue, count(*) AS num_items
FROM sales
GROUP BY ALL
