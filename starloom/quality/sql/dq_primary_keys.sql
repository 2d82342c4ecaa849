SELECT source_table, batch_id, row_id, count(*) AS row_count,
       count(DISTINCT content) AS version_count,
       CASE version_count WHEN 1 THEN 'copies' WHEN row_count THEN 'versions' ELSE 'both' END
           AS kind
FROM {{source_rows}}
GROUP BY source_table, batch_id, row_id HAVING count(*) > 1
