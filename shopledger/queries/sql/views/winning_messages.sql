-- uses: usable_messages
SELECT *
FROM usable_messages
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, message_id DESC) = 1
