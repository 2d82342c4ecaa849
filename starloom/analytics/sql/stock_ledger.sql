WITH days AS (
    SELECT product_id, warehouse_id, moved_at::DATE AS movement_date,
           sum(if(kind = 'supply', quantity, 0))::BIGINT AS supplied,
           sum(if(kind = 'shipment', quantity, 0))::BIGINT AS shipped,
           sum(if(kind = 'return', quantity, 0))::BIGINT AS returned
    FROM {{stock_movements}} GROUP BY ALL
)
SELECT *, sum(supplied + returned - shipped) OVER (
              PARTITION BY product_id, warehouse_id ORDER BY movement_date)::BIGINT AS on_hand
FROM days
