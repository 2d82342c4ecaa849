SELECT coalesce(a.state, t.state, 'N/A') AS state,
       date_trunc('month', sale_date)::DATE AS sale_month,
       count(*) FILTER (channel = 'web') AS web_lines,
       count(*) FILTER (channel = 'store') AS store_lines,
       coalesce(sum(amount_cents) FILTER (channel = 'web'), 0)::BIGINT AS web_cents,
       coalesce(sum(amount_cents) FILTER (channel = 'store'), 0)::BIGINT AS store_cents
FROM {{sales_harmonize}} s
LEFT JOIN {{current_orders}} o ON o.order_id = s.order_id
LEFT JOIN {{location_standardize}} a
       ON a.source_table = 'customer_address' AND a.location_id = o.order_shipping_address_id
LEFT JOIN {{store_dim_load}} t ON t.store_id = s.store_id
WHERE sale_date IS NOT NULL
GROUP BY 1, 2
