WITH named AS (
    SELECT batch_id, customer_id FROM ecom_customer
    UNION
    SELECT batch_id, customer_id FROM customer_address WHERE customer_id IS NOT NULL
), arrivals AS (
    SELECT customer_id, min(batch_id) AS first_batch FROM ecom_customer GROUP BY customer_id
)
SELECT batch_id, customer_id AS customer_key,
       CASE WHEN customer_id IN (SELECT customer_key FROM customer_dim_prior) THEN 'update'
            WHEN first_batch < batch_id THEN 'update'
            WHEN first_batch = batch_id THEN 'insert'
            ELSE 'reject' END AS action
FROM named LEFT JOIN arrivals USING (customer_id)
