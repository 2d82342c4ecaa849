WITH children AS (
    SELECT * EXCLUDE (updated_at) FROM {{child_rows}}
    QUALIFY row_number() OVER (
        PARTITION BY child_table, child_id ORDER BY batch_id DESC, updated_at DESC) = 1
), parents AS (
    SELECT child_table, parent_id, min(batch_id) AS parent_batch_id
    FROM {{parent_batches}} GROUP BY ALL
)
SELECT *, CASE WHEN parent_id IS NULL THEN 'null_parent'
               WHEN parent_batch_id IS NULL THEN 'missing_parent'
               WHEN parent_batch_id > batch_id THEN 'late_parent' END AS problem
FROM children LEFT JOIN parents USING (child_table, parent_id)
WHERE problem IS NOT NULL
