SELECT * EXCLUDE (batch_id), batch_id
FROM (
    SELECT 'ecom_customer' AS source_table, * FROM ecom_customer
    UNION ALL BY NAME
    SELECT 'customer_address' AS source_table, * FROM customer_address
)
WHERE batch_id = {{lowest_customer_batch}}
