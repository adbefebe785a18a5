-- uses: sales
SELECT sum(price)::DOUBLE AS total_revenue FROM sales
