SELECT source_table, row_id, max(batch_id) AS current_batch_id,
       first(updated_at ORDER BY batch_id DESC, updated_at DESC) AS current_updated_at,
       first(batch_id ORDER BY updated_at DESC, batch_id) AS newest_batch_id,
       max(updated_at) AS newest_updated_at
FROM {{source_rows}}
GROUP BY source_table, row_id HAVING current_updated_at < newest_updated_at
