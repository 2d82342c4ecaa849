SELECT s.sale_id, s.order_id, o.order_execution_time AS ordered_at, m.inventory_event_id,
       m.warehouse_id,
       date_diff('microsecond', o.order_execution_time, m.moved_at) // 1000000 AS lag_seconds
FROM {{sales_harmonize}} s
JOIN {{current_orders}} o ON o.order_id = s.order_id
LEFT JOIN {{stock_movements}} m
       ON m.kind = 'shipment' AND m.product_id = s.product_id AND m.customer_id = s.customer_id
      AND m.moved_at BETWEEN o.order_execution_time AND o.order_execution_time + INTERVAL 14 DAY
QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY m.moved_at, m.inventory_event_id) = 1
