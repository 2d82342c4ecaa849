-- The classified products without their predictions.
SELECT product_id, category,
       CASE WHEN category = 'N/A' THEN 'fill'
            WHEN surrogate_key % 5 = 0 THEN 'test'
            ELSE 'train' END AS split_name
FROM {{product_dim_load}}
