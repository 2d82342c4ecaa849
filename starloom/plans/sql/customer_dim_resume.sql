WITH start_rows AS (SELECT * FROM customer_dim_prior),
     account_rows AS (SELECT * FROM ecom_customer),
     address_rows AS (SELECT * FROM customer_address)
SELECT * FROM {{final_customer_states}}
