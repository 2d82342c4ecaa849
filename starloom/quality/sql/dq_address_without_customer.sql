SELECT a.batch_id, a.customer_id, count(DISTINCT a.customer_address_id) AS address_count,
       min(c.batch_id) AS customer_batch_id
FROM customer_address a LEFT JOIN ecom_customer c ON c.customer_id = a.customer_id
WHERE a.customer_id IS NOT NULL
  AND a.customer_id NOT IN (SELECT customer_key FROM customer_dim_prior)
GROUP BY a.batch_id, a.customer_id
HAVING customer_batch_id IS NULL OR customer_batch_id > a.batch_id
