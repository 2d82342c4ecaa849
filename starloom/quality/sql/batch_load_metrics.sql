WITH staged AS (
    SELECT batch_id, customer_id, true AS is_account FROM ecom_customer
    UNION ALL
    SELECT batch_id, customer_id, false FROM customer_address
), arrivals AS (
    SELECT customer_id, min(batch_id) AS first_batch FROM ecom_customer GROUP BY customer_id
)
SELECT batch_id, count(*) FILTER (is_account) AS customer_rows,
       count(*) FILTER (NOT is_account) AS address_rows,
       count(DISTINCT customer_id) AS unique_keys,
       count(DISTINCT customer_id) FILTER (first_batch < batch_id) AS updated_keys,
       count(DISTINCT customer_id) FILTER (first_batch IS NULL OR first_batch >= batch_id)
           AS new_keys,
       count(DISTINCT customer_id) FILTER (first_batch = batch_id) AS inserted_rows,
       count(DISTINCT customer_id) FILTER (first_batch IS NULL OR first_batch > batch_id)
           AS rejected_keys,
       (SELECT count(*) FROM arrivals a WHERE a.first_batch <= batch_id) AS total_rows
FROM staged LEFT JOIN arrivals USING (customer_id)
GROUP BY batch_id
