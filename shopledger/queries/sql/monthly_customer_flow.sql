-- uses: purchases
SELECT strftime(this_month, '%Y-%m') AS order_month,
       count(*) FILTER (is_active) AS num_active,
       count(*) FILTER (is_active AND NOT known) AS num_new,
       count(*) FILTER (is_active AND was_active) AS num_retained,
       count(*) FILTER (is_active AND known AND NOT was_active) AS num_returning,
       count(*) FILTER (was_active AND NOT is_active) AS num_lapsed
FROM (
    SELECT this_month, list_contains(months, this_month::DATE) AS is_active,
           list_contains(months, (this_month - INTERVAL 1 MONTH)::DATE) AS was_active,
           list_min(months) < this_month AS known
    FROM (SELECT list(DISTINCT month_start) AS months FROM purchases GROUP BY customer_id),
         (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
                     AS this_month
          FROM purchases)
)
GROUP BY ALL
