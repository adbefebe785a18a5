-- uses: parsed_customers
SELECT real_id AS customer_id, count(*) AS num_rows, count(DISTINCT state) AS num_states,
       first(state ORDER BY line_no) AS kept_state,
       first(state ORDER BY votes DESC, line_no) AS usual_state
FROM (SELECT *, count(state) OVER (PARTITION BY real_id, state) AS votes FROM parsed_customers)
WHERE real_id IS NOT NULL
GROUP BY real_id
HAVING num_states > 1
