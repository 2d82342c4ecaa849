WITH judged AS (
    SELECT s.channel, s.amount_cents,
           CASE WHEN s.recency > min(s.recency) OVER (
                    PARTITION BY s.channel, s.sale_id, s.batch_id, s.updated_at) THEN 'copy'
                WHEN s.recency > 1 THEN 'superseded'
                WHEN s.channel = 'web' AND o.order_id IS NULL THEN 'no_order'
                WHEN o.order_cancelled THEN 'cancelled'
                ELSE 'loaded' END AS outcome
    FROM {{sales_log}} s LEFT JOIN {{current_orders}} o ON o.order_id = s.order_id
)
SELECT channel, outcome, count(*) AS row_count,
       coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM judged GROUP BY channel, outcome
