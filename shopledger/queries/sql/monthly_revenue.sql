-- uses: sales
SELECT order_month, sum(price)::DOUBLE AS monthly_revenue FROM sales GROUP BY ALL ORDER BY ALL
