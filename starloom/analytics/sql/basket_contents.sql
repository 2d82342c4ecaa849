SELECT DISTINCT order_id, product_id FROM {{sales_harmonize}}
WHERE channel = 'web' AND product_id IS NOT NULL
