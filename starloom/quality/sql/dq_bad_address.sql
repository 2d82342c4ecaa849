WITH address_rows AS (SELECT DISTINCT * FROM customer_address)
SELECT customer_address_id, batch_id, customer_address_updated_at, customer_id, customer_address,
       reason
FROM {{split_addresses}} WHERE reason IS NOT NULL
