-- All sales are worked out anew as of each batch (sign 1) and as of just before it (sign -1).
WITH sales AS (
    SELECT * FROM {{sales_log}}
), viewpoints AS (
    SELECT batch_id AS batch, unnest([batch_id, batch_id - 1]) AS up_to, unnest([1, -1]) AS sign
    FROM (SELECT batch_id FROM sales UNION SELECT batch_id FROM ecom_order)
), lines AS (
    SELECT * FROM viewpoints JOIN sales ON batch_id <= up_to
    QUALIFY row_number() OVER (PARTITION BY batch, sign, channel, sale_id ORDER BY recency) = 1
), orders AS (
    SELECT * FROM viewpoints JOIN ecom_order ON batch_id <= up_to
    QUALIFY row_number() OVER (
        PARTITION BY batch, sign, order_id
        ORDER BY batch_id DESC, order_line_item_updated_at DESC) = 1
)
SELECT l.batch AS batch_id, channel, coalesce(till_date, order_execution_time::DATE) AS sale_date,
       sum(l.sign)::BIGINT AS line_change,
       sum(l.sign * coalesce(quantity, 0))::BIGINT AS unit_change,
       sum(l.sign * coalesce(amount_cents, 0))::BIGINT AS cents_change
FROM lines l
LEFT JOIN orders o ON o.batch = l.batch AND o.sign = l.sign AND o.order_id = l.order_id
WHERE channel = 'store' OR (o.order_id IS NOT NULL AND order_cancelled IS NOT TRUE)
GROUP BY 1, 2, 3 HAVING line_change <> 0 OR unit_change <> 0 OR cents_change <> 0
