SELECT DISTINCT source_table, row_id, batch_id, updated_at, column_name,
       CASE column_name WHEN 'customer_address' THEN 255
                        WHEN 'order_special_instructions' THEN 200
                        ELSE 80 END AS max_length,
       length(cell)::INT AS actual_length
FROM {{source_cells}}
WHERE is_text AND actual_length > max_length
