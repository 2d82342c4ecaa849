SELECT 'customer_address' AS child_table, customer_address_id AS child_id,
       customer_id AS parent_id, batch_id, customer_address_updated_at AS updated_at
FROM customer_address
UNION ALL
SELECT 'order_line_item', order_line_item_id, order_id, batch_id, order_line_item_updated_at
FROM order_line_item
UNION ALL
SELECT 'store_location', store_location_id, store_id, batch_id, store_updated_at
FROM store_location
