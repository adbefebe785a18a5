-- uses: purchases
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT customer_id, min(month_start) AS cohort FROM purchases GROUP BY ALL)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month_start)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS num_customers, num_customers / cohort_size AS retention
FROM purchases JOIN members USING (customer_id)
GROUP BY cohort, month_start, cohort_size
