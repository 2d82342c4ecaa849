-- The rows of address_rows, which the including statement defines, with their fields or defect.
WITH lined AS (
    SELECT *, string_split(a.customer_address, chr(10)) AS lines FROM address_rows a
), halved AS (
    SELECT *, string_split(lines[3], ',') AS halves FROM lined
), tokenized AS (
    SELECT *, regexp_extract_all(halves[2], '[^[:space:]]+') AS tokens FROM halved
), judged AS (
    SELECT *, CASE WHEN lines IS NULL THEN 'null_text'
                   WHEN len(lines) <> 3 THEN 'line_count'
                   WHEN len(halves) <> 2 THEN 'comma_count'
                   WHEN len(tokens) <> 2 THEN 'token_count' END AS reason
    FROM tokenized
)
SELECT * EXCLUDE (lines, halves, tokens),
       CASE WHEN reason IS NULL THEN struct_pack(
           name := lines[1], street := lines[2], city := halves[1], state := tokens[1],
           zip := tokens[2], updated_at := customer_address_updated_at) END AS fields
FROM judged
