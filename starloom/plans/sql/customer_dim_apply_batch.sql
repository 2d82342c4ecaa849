WITH start_rows AS (SELECT * FROM customer_dim_prior),
     account_rows AS (SELECT * FROM ecom_customer WHERE batch_id = {{lowest_customer_batch}}),
     address_rows AS (SELECT * FROM customer_address WHERE batch_id = {{lowest_customer_batch}})
SELECT * FROM {{final_customer_states}}
