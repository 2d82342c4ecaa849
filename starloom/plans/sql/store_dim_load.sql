-- DuckDB's arg_max passes over null values.
WITH counted AS (
    SELECT * FROM retail_store
    QUALIFY row_number() OVER (PARTITION BY store_id, batch_id ORDER BY store_updated_at DESC) = 1
), stores AS (
    SELECT row_number() OVER (ORDER BY min(batch_id), store_id) AS surrogate_key, store_id,
           arg_max(store_name, batch_id) AS name,
           arg_max(store_manager_name, batch_id) AS manager_name,
           arg_max(store_number_of_employees, batch_id) AS number_of_employees,
           arg_max(store_opened_date, batch_id) AS opened_date,
           arg_max(store_closed_date, batch_id) AS closed_date
    FROM counted GROUP BY store_id
), chosen AS (
    SELECT * FROM {{current_store_locations}}
    QUALIFY row_number() OVER (
        PARTITION BY store_id ORDER BY store_updated_at DESC, store_location_id DESC) = 1
)
SELECT s.*, coalesce(p.city, 'N/A') AS city, coalesce(p.state, 'N/A') AS state,
       coalesce(p.zip, 'N/A') AS zip, c.store_location_sq_footage AS sq_footage
FROM stores s
LEFT JOIN chosen c ON c.store_id = s.store_id
LEFT JOIN {{location_standardize}} p
       ON p.source_table = 'store_location' AND p.location_id = c.store_location_id
