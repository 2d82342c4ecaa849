WITH start_rows AS (
    SELECT * FROM customer_dim_prior WHERE false
), current_accounts AS (
    SELECT * FROM ecom_customer
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY batch_id DESC, customer_updated_at DESC) = 1
), account_rows AS (
    SELECT * REPLACE (0 AS batch_id) FROM current_accounts
), address_rows AS (
    SELECT * REPLACE (0 AS batch_id) FROM {{current_addresses}}
)
SELECT * FROM {{final_customer_states}}
