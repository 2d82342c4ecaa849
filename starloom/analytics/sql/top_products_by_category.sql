WITH monthly AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, category, product_id, name,
           coalesce(sum(amount_cents), 0)::BIGINT AS net_cents,
           coalesce(sum(amount_cents) FILTER (channel = 'web'), 0)::BIGINT AS web_cents,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM {{sales_harmonize}} JOIN {{product_dim_load}} USING (product_id)
    WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT sale_month, category,
       row_number() OVER (
           PARTITION BY sale_month, category ORDER BY net_cents DESC, product_id)::INT
           AS sales_rank,
       product_id, name, net_cents, web_cents, units
FROM monthly QUALIFY sales_rank <= 5
