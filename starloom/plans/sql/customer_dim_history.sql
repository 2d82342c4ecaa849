WITH start_rows AS (
    SELECT * FROM customer_dim_prior WHERE false
), account_rows AS (
    SELECT * FROM ecom_customer
), address_rows AS (
    SELECT * FROM customer_address
), states AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (last_update_date, batch_id))) AS tracked
    FROM {{customer_states}}
), changed AS (
    SELECT * EXCLUDE (tracked) FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_key ORDER BY batch_id)
), dated AS (
    SELECT *, max(last_update_date) OVER own AS since, row_number() OVER own::INT AS version
    FROM changed WINDOW own AS (PARTITION BY customer_key ORDER BY batch_id)
)
SELECT * EXCLUDE (since, batch_id) REPLACE (
           row_number() OVER (ORDER BY batch_id, customer_key) AS surrogate_key,
           since AS effective_date,
           lead(since, 1, DATE '2099-12-31') OVER own AS expiration_date,
           lead(since) OVER own IS NULL AS is_current_row),
       batch_id
FROM dated WINDOW own AS (PARTITION BY customer_key ORDER BY batch_id)
