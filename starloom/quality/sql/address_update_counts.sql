WITH versions AS (
    SELECT DISTINCT customer_id, customer_address_type AS kind, customer_address_id,
           customer_address_updated_at AS updated_at
    FROM customer_address WHERE customer_id IS NOT NULL AND customer_address_type IN ('B', 'S')
)
SELECT customer_id,
       greatest(count(*) FILTER (kind = 'B') - 1, 0) AS billing_number_of_updates,
       max(updated_at) FILTER (kind = 'B') AS billing_last_update,
       greatest(count(*) FILTER (kind = 'S') - 1, 0) AS shipping_number_of_updates,
       max(updated_at) FILTER (kind = 'S') AS shipping_last_update
FROM versions GROUP BY customer_id
