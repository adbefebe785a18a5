-- uses: sales
SELECT customer_id, sum(price)::DOUBLE AS total_revenue
FROM sales
GROUP BY customer_id
ORDER BY sum(price) DESC NULLS LAST, customer_id NULLS FIRST
LIMIT 10
