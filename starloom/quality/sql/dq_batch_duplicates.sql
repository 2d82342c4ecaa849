WITH slotted AS (
    SELECT batch_id, customer_id, 'customer' AS slot, customer_updated_at AS updated_at,
           NULL::BIGINT AS address_id, t::VARCHAR AS content
    FROM ecom_customer t
    UNION ALL
    SELECT batch_id, customer_id, if(customer_address_type = 'B', 'billing', 'shipping'),
           customer_address_updated_at, customer_address_id, t::VARCHAR
    FROM customer_address t WHERE customer_address_type IN ('B', 'S') AND customer_id IS NOT NULL
)
SELECT batch_id, customer_id, slot, count(*) AS row_count,
       count(DISTINCT content) AS distinct_rows, max(updated_at) AS winner_updated_at,
       first(address_id ORDER BY updated_at DESC, address_id DESC) AS winner_address_id
FROM slotted GROUP BY batch_id, customer_id, slot HAVING count(*) > 1
