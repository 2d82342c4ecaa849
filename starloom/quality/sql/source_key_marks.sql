SELECT source_table, count(row_id) AS row_count, count(DISTINCT row_id) AS id_count,
       max(row_id) AS max_id, coalesce(max(row_id) + 1, 1) AS next_id,
       max(batch_id) AS last_batch_id, max(updated_at) AS last_updated_at
FROM unnest(['ecom_customer', 'customer_address', 'ecom_order', 'order_line_item', 'product',
             'product_supplier', 'inventory', 'retail_store', 'store_location', 'store_sales'])
     AS declared (source_table)
LEFT JOIN {{source_rows}} USING (source_table)
GROUP BY source_table
