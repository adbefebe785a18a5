-- uses: clean_orders
SELECT DISTINCT * FROM clean_orders
