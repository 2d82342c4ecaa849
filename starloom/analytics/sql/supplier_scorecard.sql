WITH own AS (
    SELECT product_id, preferred_supplier_id AS owner FROM {{product_dim_load}}
), movements AS (
    SELECT * FROM {{stock_movements}} LEFT JOIN own USING (product_id)
), sales AS (
    SELECT * FROM {{sales_harmonize}} JOIN own USING (product_id)
), figures AS (
    SELECT supplier_id, supplier_name,
           (SELECT count(*) FROM own WHERE owner = s.supplier_id) AS own_products,
           (SELECT count(*) FROM movements m
            WHERE kind = 'supply' AND m.supplier_id = s.supplier_id) AS deliveries,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM movements m
            WHERE kind = 'supply' AND m.supplier_id = s.supplier_id) AS delivered_units,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM movements
            WHERE kind = 'shipment' AND owner = s.supplier_id) AS shipped_units,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM movements
            WHERE kind = 'return' AND owner = s.supplier_id) AS returned_units,
           (SELECT coalesce(sum(amount_cents), 0)::BIGINT FROM sales
            WHERE owner = s.supplier_id) AS net_cents
    FROM {{current_suppliers}} s
)
SELECT * EXCLUDE (net_cents), returned_units / nullif(shipped_units, 0) AS return_rate, net_cents
FROM figures
