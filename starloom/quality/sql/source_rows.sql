-- Every row of the ten source tables, with all its values as one text.
SELECT 'ecom_customer' AS source_table, customer_id AS row_id, batch_id,
       customer_updated_at AS updated_at, t::VARCHAR AS content
FROM ecom_customer t
UNION ALL
SELECT 'customer_address', customer_address_id, batch_id, customer_address_updated_at, t::VARCHAR
FROM customer_address t
UNION ALL
SELECT 'ecom_order', order_id, batch_id, order_line_item_updated_at, t::VARCHAR FROM ecom_order t
UNION ALL
SELECT 'order_line_item', order_line_item_id, batch_id, order_line_item_updated_at, t::VARCHAR
FROM order_line_item t
UNION ALL
SELECT 'product', product_id, batch_id, product_updated_at, t::VARCHAR FROM product t
UNION ALL
SELECT 'product_supplier', supplier_id, batch_id, supplier_updated_at, t::VARCHAR
FROM product_supplier t
UNION ALL
SELECT 'inventory', inventory_event_id, batch_id, inventory_updated_at, t::VARCHAR FROM inventory t
UNION ALL
SELECT 'retail_store', store_id, batch_id, store_updated_at, t::VARCHAR FROM retail_store t
UNION ALL
SELECT 'store_location', store_location_id, batch_id, store_updated_at, t::VARCHAR
FROM store_location t
UNION ALL
SELECT 'store_sales', store_sales_id, batch_id, store_sales_updated_at, t::VARCHAR
FROM store_sales t
