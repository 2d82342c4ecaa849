-- The scored orders without their scores.
SELECT order_id,
       first(order_execution_time ORDER BY order_line_item_updated_at, batch_id) AS ordered_at,
       first(order_cancelled ORDER BY batch_id DESC, order_line_item_updated_at DESC) IS TRUE
           AS was_cancelled
FROM ecom_order GROUP BY order_id HAVING ordered_at >= TIMESTAMP '2024-05-01'
