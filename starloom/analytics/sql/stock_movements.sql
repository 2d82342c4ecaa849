WITH events AS (
    SELECT * FROM inventory
    QUALIFY row_number() OVER (
        PARTITION BY inventory_event_id ORDER BY batch_id DESC, inventory_updated_at DESC) = 1
)
SELECT inventory_event_id, inventory_product_id AS product_id,
       inventory_warehouse_id AS warehouse_id, inventory_supplier_id AS supplier_id,
       inventory_ship_customer_id AS customer_id, inventory_quantity AS quantity,
       inventory_inserted_at AS moved_at,
       lower(regexp_replace(inventory_event_type, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS kind
FROM events
WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity > 0
  AND kind IN ('supply', 'shipment', 'return')
