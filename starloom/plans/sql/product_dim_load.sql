-- DuckDB's arg_max passes over null values.
WITH counted AS (
    SELECT *, regexp_replace(product_category, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS unpadded,
           nullif(upper(unpadded), '') AS clean_category
    FROM product
    QUALIFY row_number() OVER (
        PARTITION BY product_id, batch_id ORDER BY product_updated_at DESC) = 1
), products AS (
    SELECT row_number() OVER (ORDER BY min(batch_id), product_id) AS surrogate_key, product_id,
           arg_max(product_name, batch_id) AS name,
           arg_max(product_description, batch_id) AS description,
           coalesce(arg_max(clean_category, batch_id), 'N/A') AS category,
           arg_max(product_brand, batch_id) AS brand,
           arg_max(product_unit_cost, batch_id) AS unit_cost,
           arg_max(product_introduced_date, batch_id) AS introduced_date,
           arg_max(product_discontinued, batch_id) AS discontinued,
           arg_max(product_no_longer_offered, batch_id) AS no_longer_offered,
           arg_max(product_preferred_supplier_id, batch_id) AS preferred_supplier_id,
           arg_max(product_updated_at, batch_id)::DATE AS last_update_date
    FROM counted GROUP BY product_id
)
SELECT p.* EXCLUDE (last_update_date), coalesce(s.supplier_name, 'N/A') AS supplier_name,
       p.last_update_date
FROM products p
LEFT JOIN {{current_suppliers}} s ON s.supplier_id = p.preferred_supplier_id
