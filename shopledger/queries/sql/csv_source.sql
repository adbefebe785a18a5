-- uses: inbox_fields
SELECT file_name, picked[1] AS customer_id, picked[2] AS customer_unique_id,
       picked[3] AS customer_city, picked[4] AS customer_state
FROM (
    SELECT *, [
        if(fields[list_position(header, wanted)] IN $missing, NULL,
           fields[list_position(header, wanted)])
        FOR wanted IN required
    ] AS picked
    FROM (
        SELECT *,
               ['customer_id', 'customer_unique_id', 'customer_city', 'customer_state'] AS required
        FROM inbox_fields
    )
)
WHERE starts_with(file_name, 'customers/') AND list_has_all(header, required)
  AND NOT is_header AND line_text <> '' AND len(fields) <= len(header)
