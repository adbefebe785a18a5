SELECT line_no,
       if(customer_id IN $missing, NULL, customer_id) AS checkout_id,
       if(customer_unique_id IN $missing, NULL, customer_unique_id) AS real_id,
       if(customer_city IN $missing, NULL, trim(customer_city, $padding)) AS city,
       if(customer_state IN $missing, NULL, trim(customer_state, $padding)) AS state
FROM raw_customers
