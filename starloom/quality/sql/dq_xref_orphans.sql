WITH orders AS (
    SELECT * FROM {{current_orders}}
), lines AS (
    SELECT *, if(channel = 'web', 'order_line_item', 'store_sales') AS source_table
    FROM {{sales_log}} WHERE recency = 1
), unresolved (source_table, row_id, column_name, batch_id, missing_value) AS (
    SELECT 'ecom_order', order_id, 'customer_id', batch_id, customer_id
    FROM orders ANTI JOIN customer_address USING (customer_id)
    UNION ALL
    SELECT 'ecom_order', order_id, 'order_shipping_address_id', batch_id, order_shipping_address_id
    FROM orders ANTI JOIN customer_address ON customer_address_id = order_shipping_address_id
    UNION ALL
    SELECT source_table, sale_id, source_table || '_product_id', batch_id, product_id
    FROM lines ANTI JOIN product USING (product_id)
    UNION ALL
    SELECT source_table, sale_id, 'store_sales_store_id', batch_id, store_id
    FROM lines ANTI JOIN retail_store USING (store_id)
)
SELECT * FROM unresolved WHERE missing_value IS NOT NULL
