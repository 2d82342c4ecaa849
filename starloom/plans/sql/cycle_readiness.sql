WITH counted AS (
    SELECT batch_id,
           count(*) FILTER (source_table IN (
               'ecom_customer', 'customer_address', 'ecom_order', 'order_line_item'))
               AS ecommerce_rows,
           count(*) FILTER (source_table IN ('product', 'product_supplier', 'inventory'))
               AS inventory_rows,
           count(*) FILTER (source_table IN ('retail_store', 'store_location', 'store_sales'))
               AS instore_rows
    FROM {{source_rows}} GROUP BY batch_id
), judged AS (
    SELECT *, concat_ws(',', if(ecommerce_rows = 0, 'ecommerce', NULL),
                        if(instore_rows = 0, 'instore', NULL),
                        if(inventory_rows = 0, 'inventory', NULL)) AS missing_systems,
           missing_systems = '' AS is_ready
    FROM counted
)
SELECT *, bool_and(is_ready) OVER (ORDER BY batch_id) AS is_runnable FROM judged
