SELECT 'customer_address' AS child_table, customer_id AS parent_id, batch_id FROM ecom_customer
UNION
SELECT 'order_line_item', order_id, batch_id FROM ecom_order
UNION
SELECT 'store_location', store_id, batch_id FROM retail_store
