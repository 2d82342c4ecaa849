WITH prices AS (
    SELECT product_id, date_trunc('week', sale_date)::DATE AS week_start, channel,
           sum(quantity)::BIGINT AS units, sum(amount_cents) / sum(quantity) AS price
    FROM {{sales_harmonize}} WHERE NOT is_return AND quantity > 0 AND amount_cents > 0
    GROUP BY ALL
)
SELECT product_id, week_start, w.units AS web_units, s.units AS store_units,
       w.price AS web_price_cents, s.price AS store_price_cents, s.price / w.price AS price_ratio
FROM prices w JOIN prices s USING (product_id, week_start)
WHERE w.channel = 'web' AND s.channel = 'store'
