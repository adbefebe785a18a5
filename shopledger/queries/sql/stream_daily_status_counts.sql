-- uses: usable_messages
SELECT changed_at::DATE AS change_day, order_status, count(*) FILTER (on_time) AS num_on_time,
       count(*) FILTER (NOT on_time) AS num_late, sum(sent - 1)::BIGINT AS num_repeats
FROM (
    SELECT order_status, changed_at, count(*) AS sent,
           min(received_at) <= changed_at + INTERVAL 72 HOURS AS on_time
    FROM usable_messages
    GROUP BY order_id, order_status, changed_at
)
GROUP BY ALL
