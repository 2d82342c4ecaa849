SELECT coalesce(o.order_id, l.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'waiting'
            WHEN o.order_cancelled THEN 'cancelled'
            ELSE 'placed' END AS status,
       o.customer_id, o.order_execution_time AS ordered_at, count(l.sale_id) AS line_count,
       coalesce(sum(l.quantity), 0)::BIGINT AS units,
       coalesce(sum(l.amount_cents), 0)::BIGINT AS amount_cents
FROM {{current_orders}} o
FULL JOIN (SELECT * FROM {{sales_log}} WHERE recency = 1 AND order_id IS NOT NULL) l
       ON l.order_id = o.order_id
GROUP BY 1, 2, 3, 4
