-- uses: inbox_fields
SELECT file_name, len(lacking) = 0 AS accepted,
       nullif(array_to_string(lacking, ','), '') AS missing_columns,
       count(*) FILTER (is_record) AS num_records,
       count(*) FILTER (NOT is_header AND line_text = '') AS num_empty,
       count(*) FILTER (is_record AND len(fields) < len(header)) AS num_short,
       count(*) FILTER (is_record AND (fields IS NULL OR len(fields) > len(header)))
           AS num_malformed
FROM (
    SELECT *, NOT is_header AND line_text <> '' AS is_record, [
        wanted FOR wanted IN CASE
            WHEN starts_with(file_name, 'customers/')
                THEN ['customer_id', 'customer_unique_id', 'customer_city', 'customer_state']
            WHEN starts_with(file_name, 'order_items/')
                THEN ['order_id', 'order_item_id', 'product_id', 'price']
            ELSE []
        END IF NOT list_contains(header, wanted)
    ] AS lacking
    FROM inbox_fields
)
GROUP BY file_name, lacking
