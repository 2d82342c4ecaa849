WITH address_rows AS (SELECT DISTINCT * FROM customer_address)
SELECT a.* EXCLUDE (fields) REPLACE (coalesce(a.reason, 'no_customer') AS reason)
FROM {{split_addresses}} a
LEFT JOIN {{incremental_keys}} k ON k.customer_key = a.customer_id AND k.batch_id = a.batch_id
WHERE a.reason IS NOT NULL OR coalesce(k.action, 'reject') = 'reject'
