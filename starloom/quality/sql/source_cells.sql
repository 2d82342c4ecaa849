-- Every value of the ten source tables as text, with its type and the row it belongs to.
WITH all_rows AS (
    SELECT 'ecom_customer' AS source_table, customer_id AS row_id,
           customer_updated_at AS updated_at, to_json(t) AS cells, batch_id, typeof(t) AS layout
    FROM ecom_customer t
    UNION ALL
    SELECT 'customer_address', customer_address_id, customer_address_updated_at, to_json(t),
           batch_id, typeof(t)
    FROM customer_address t
    UNION ALL
    SELECT 'ecom_order', order_id, order_line_item_updated_at, to_json(t), batch_id, typeof(t)
    FROM ecom_order t
    UNION ALL
    SELECT 'order_line_item', order_line_item_id, order_line_item_updated_at, to_json(t),
           batch_id, typeof(t)
    FROM order_line_item t
    UNION ALL
    SELECT 'product', product_id, product_updated_at, to_json(t), batch_id, typeof(t)
    FROM product t
    UNION ALL
    SELECT 'product_supplier', supplier_id, supplier_updated_at, to_json(t), batch_id, typeof(t)
    FROM product_supplier t
    UNION ALL
    SELECT 'inventory', inventory_event_id, inventory_updated_at, to_json(t), batch_id, typeof(t)
    FROM inventory t
    UNION ALL
    SELECT 'retail_store', store_id, store_updated_at, to_json(t), batch_id, typeof(t)
    FROM retail_store t
    UNION ALL
    SELECT 'store_location', store_location_id, store_updated_at, to_json(t), batch_id, typeof(t)
    FROM store_location t
    UNION ALL
    SELECT 'store_sales', store_sales_id, store_sales_updated_at, to_json(t), batch_id, typeof(t)
    FROM store_sales t
), named AS (
    SELECT *, unnest(json_keys(cells)) AS column_name, unnest(cells ->> '$.*') AS cell
    FROM all_rows
)
SELECT source_table, row_id, batch_id, updated_at, column_name,
       contains(layout, ' ' || column_name || ' VARCHAR') AS is_text, cell
FROM named WHERE column_name <> 'batch_id'
