SELECT grouping(channel, category, sale_month)::INT AS total_level, channel, category, sale_month,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount_cents), 0)::BIGINT AS net_cents, count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM {{categorized_sales}})
GROUP BY CUBE (channel, category, sale_month) HAVING count(*) > 0
