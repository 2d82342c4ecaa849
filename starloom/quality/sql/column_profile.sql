SELECT source_table, batch_id, column_name, count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(DISTINCT if(NOT is_text AND cell = '-0.0', '0.0', cell)) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (regexp_full_match(cell, '[[:space:]]*')) END
           AS blank_count,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM {{source_cells}}
GROUP BY source_table, batch_id, column_name, is_text
