WITH days AS (
    SELECT channel, sale_date, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount_cents), 0)::BIGINT AS net_cents,
           count(DISTINCT customer_id) AS customers
    FROM {{sales_harmonize}} WHERE sale_date IS NOT NULL GROUP BY channel, sale_date
)
SELECT d.*,
       sum(if(d.sale_date - e.sale_date <= 6, e.net_cents, 0))::BIGINT AS trailing_week_cents,
       sum(if(e.sale_date >= date_trunc('month', d.sale_date), e.net_cents, 0))::BIGINT
           AS month_to_date_cents,
       sum(if(d.sale_date - e.sale_date = 7, e.net_cents, 0))::BIGINT AS week_earlier_cents
FROM days d JOIN days e ON e.channel = d.channel AND e.sale_date <= d.sale_date
GROUP BY ALL
