WITH instore AS (
    SELECT *, min(batch_id) OVER (PARTITION BY source_table, row_id) AS first_batch
    FROM {{source_rows}}
    WHERE source_table IN ('retail_store', 'store_location', 'store_sales')
), slots AS (
    SELECT DISTINCT unnest(['retail_store', 'store_location', 'store_sales']) AS source_table,
           batch_id
    FROM instore
)
SELECT source_table, batch_id, count(row_id) AS extracted_rows,
       count(DISTINCT content) AS staged_rows,
       count(DISTINCT row_id) FILTER (first_batch = batch_id) AS new_ids,
       count(DISTINCT row_id) FILTER (first_batch < batch_id) AS known_ids,
       max(updated_at) AS max_updated_at
FROM slots LEFT JOIN instore USING (source_table, batch_id)
GROUP BY source_table, batch_id
