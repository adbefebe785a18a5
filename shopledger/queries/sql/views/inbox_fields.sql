-- Every inbox line with its fields, null if its quoting is broken, and its file's header.
SELECT file_name, line_text, fields,
       row_number() OVER in_file = 1 AS is_header,
       first(fields) OVER in_file AS header
FROM (
    SELECT *,
           CASE WHEN array_to_string(pieces, '') = line || ',' THEN [
               if(piece LIKE '"%', replace(piece[2:-3], '""', '"'), left(piece, -1))
               FOR piece IN pieces
           ] END AS fields
    FROM (
        SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),') AS pieces
        FROM (
            SELECT *,
                   if(line_no = min(line_no) OVER (PARTITION BY file_name),
                      ltrim(line_text, chr(65279)), line_text) AS line
            FROM inbox_lines
        )
    )
)
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
