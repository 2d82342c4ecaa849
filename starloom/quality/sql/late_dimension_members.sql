WITH mentions (dimension, member_id, record, batch_id) AS (
    SELECT 'customer', customer_id, 'order ' || order_id, batch_id FROM ecom_order
    UNION ALL
    SELECT unnest(['product', 'store']), unnest([product_id, store_id]),
           channel || ' ' || sale_id, batch_id
    FROM {{sales_log}}
), members (dimension, member_id, member_batch_id) AS (
    SELECT 'customer', customer_id, min(batch_id) FROM ecom_customer GROUP BY customer_id
    UNION ALL
    SELECT 'product', product_id, min(batch_id) FROM product GROUP BY product_id
    UNION ALL
    SELECT 'store', store_id, min(batch_id) FROM retail_store GROUP BY store_id
)
SELECT dimension, member_id, min(batch_id) AS first_reference_batch_id, member_batch_id,
       count(DISTINCT record) AS early_records
FROM mentions LEFT JOIN members USING (dimension, member_id)
WHERE member_id IS NOT NULL AND (member_batch_id IS NULL OR batch_id < member_batch_id)
GROUP BY dimension, member_id, member_batch_id
