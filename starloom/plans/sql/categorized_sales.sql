SELECT s.*, coalesce(p.category, 'N/A') AS category, coalesce(p.brand, 'N/A') AS brand,
       p.product_id IS NOT NULL AS is_known_product
FROM {{sales_harmonize}} s
LEFT JOIN {{product_dim_load}} p ON p.product_id = s.product_id
