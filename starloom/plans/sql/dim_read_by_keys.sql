SELECT * FROM customer_dim_prior SEMI JOIN {{incremental_keys}} USING (customer_key)
