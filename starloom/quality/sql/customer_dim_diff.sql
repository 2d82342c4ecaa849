WITH paired AS (
    SELECT a.customer_key, a.surrogate_key, b.customer_key IS NULL AS is_inserted,
           to_json(a) AS new_row, to_json(b) AS old_row
    FROM {{customer_dim_resume}} a
    LEFT JOIN customer_dim_prior b ON b.customer_key = a.customer_key
), compared AS (
    SELECT *, [c FOR c IN list_sort(json_keys(new_row))
               IF NOT is_inserted AND (new_row ->> c) IS DISTINCT FROM (old_row ->> c)] AS changed
    FROM paired
)
SELECT customer_key, surrogate_key,
       CASE WHEN is_inserted THEN 'inserted'
            WHEN len(changed) > 0 THEN 'updated'
            ELSE 'unchanged' END AS status,
       coalesce(array_to_string(changed, ','), '') AS changed_columns,
       len(changed)::INT AS changed_count
FROM compared
