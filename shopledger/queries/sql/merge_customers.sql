-- uses: clean_customers
SELECT *, 'kept' AS action FROM shop_customers
UNION ALL
SELECT *, 'inserted'
FROM clean_customers ANTI JOIN shop_customers USING (customer_id)
WHERE customer_id IS NOT NULL
