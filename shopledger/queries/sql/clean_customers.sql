-- uses: parsed_customers
SELECT real_id AS customer_id, city AS customer_city, state AS customer_state
FROM parsed_customers
QUALIFY row_number() OVER (PARTITION BY real_id ORDER BY line_no) = 1
