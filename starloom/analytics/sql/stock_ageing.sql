WITH past AS (
    SELECT *,
           sum(if(kind = 'shipment', quantity, 0)) OVER shelf AS all_shipped,
           sum(if(kind = 'shipment', 0, quantity)) OVER (
               shelf ORDER BY moved_at, inventory_event_id) AS received_so_far
    FROM {{stock_movements}} WHERE moved_at < TIMESTAMP '2024-07-01'
    WINDOW shelf AS (PARTITION BY product_id, warehouse_id)
)
SELECT inventory_event_id, product_id, warehouse_id, moved_at::DATE AS received_date,
       (DATE '2024-07-01' - moved_at::DATE)::INT AS age_days, quantity AS lot_units,
       least(quantity, received_so_far - all_shipped)::BIGINT AS remaining_units
FROM past WHERE kind <> 'shipment' AND received_so_far > all_shipped
