WITH marks AS (
    SELECT source_table, batch_id,
           max(max(updated_at)) OVER (
               PARTITION BY source_table ORDER BY batch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_mark
    FROM {{source_rows}} GROUP BY source_table, batch_id
)
SELECT source_table, batch_id, previous_mark, count(*) AS row_count,
       count(*) FILTER (updated_at <= previous_mark) AS late_rows,
       min(updated_at) AS oldest_updated_at
FROM {{source_rows}} JOIN marks USING (source_table, batch_id)
GROUP BY source_table, batch_id, previous_mark
