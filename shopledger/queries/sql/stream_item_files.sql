-- uses: inbox_fields
SELECT file_name, count(*) AS num_records, count(*) FILTER (NOT readable) AS num_unreadable,
       count(*) FILTER (readable AND price IS NULL) AS num_invalid_price,
       count(*) FILTER (readable AND price <= 0) AS num_non_positive,
       count(*) FILTER (readable AND price > 0) AS num_loaded,
       coalesce(sum(price) FILTER (readable AND price > 0), 0)::DOUBLE AS loaded_value
FROM (
    SELECT file_name,
           list_has_all(header, ['order_id', 'order_item_id', 'product_id', 'price'])
               AND coalesce(len(fields) <= len(header), false) AS readable,
           trim(fields[list_position(header, 'price')], $padding) AS amount,
           CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(amount AS DECIMAL(18, 2)) END AS price
    FROM inbox_fields
    WHERE starts_with(file_name, 'order_items/') AND NOT is_header AND line_text <> ''
)
GROUP BY file_name
