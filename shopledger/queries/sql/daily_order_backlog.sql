-- uses: usable_messages
WITH days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE
        AS backlog_day
    FROM usable_messages
), statuses AS (
    SELECT backlog_day, order_id, order_status
    FROM days JOIN usable_messages ON changed_at::DATE <= backlog_day
    QUALIFY row_number() OVER (
        PARTITION BY backlog_day, order_id ORDER BY changed_at DESC, message_id DESC
    ) = 1
)
SELECT backlog_day, order_status, count(DISTINCT order_id) AS num_orders,
       coalesce(sum(price), 0)::DOUBLE AS open_value
FROM statuses LEFT JOIN shop_order_items USING (order_id)
WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable')
GROUP BY ALL
