SELECT store_id, sale_date, count(*) AS line_count, count(*) FILTER (is_return) AS return_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount_cents), 0)::BIGINT AS net_cents
FROM {{sales_harmonize}} WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_id, sale_date
