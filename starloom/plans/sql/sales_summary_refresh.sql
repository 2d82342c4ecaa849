WITH days AS (
    SELECT channel, sale_date, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount_cents), 0)::BIGINT AS net_cents
    FROM {{sales_harmonize}} GROUP BY ALL
)
SELECT days.*, max(r.batch_id) AS last_batch_id
FROM days JOIN {{sales_restatements}} r
    ON r.channel = days.channel AND r.sale_date IS NOT DISTINCT FROM days.sale_date
GROUP BY ALL
