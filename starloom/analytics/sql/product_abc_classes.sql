WITH revenue AS (
    SELECT product_id, coalesce(sum(amount_cents), 0)::BIGINT AS net_cents
    FROM (SELECT DISTINCT product_id FROM product) LEFT JOIN {{sales_harmonize}} USING (product_id)
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(net_cents) OVER best_first AS so_far, sum(greatest(net_cents, 0)) OVER () AS earned
    FROM revenue WINDOW best_first AS (ORDER BY net_cents DESC, product_id)
)
SELECT product_id, net_cents, revenue_rank,
       CASE WHEN net_cents > 0 THEN so_far / earned END AS cumulative_share,
       CASE WHEN net_cents <= 0 THEN 'none'
            WHEN (so_far - net_cents) * 100 < earned * 80 THEN 'A'
            WHEN (so_far - net_cents) * 100 < earned * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
