-- uses: usable_messages
SELECT order_id, (row_number() OVER in_time)::INTEGER AS version, order_status,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    FROM (
        FROM usable_messages
        QUALIFY message_id = max(message_id) OVER (PARTITION BY order_id, changed_at)
    )
    QUALIFY order_status IS DISTINCT FROM
            lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at)
)
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at)
