-- What the default statement returns.
SELECT year(f.sale_date)::INT AS calendar_year, quarter(f.sale_date)::INT AS calendar_quarter,
       f.channel, f.category, coalesce(c.referral_type, 'N/A') AS referral_type,
       count(*) AS line_count, count(DISTINCT s.store_id) AS stores,
       coalesce(sum(f.amount_cents), 0)::BIGINT AS net_cents
FROM {{categorized_sales}} f
LEFT JOIN {{warehouse_run}} c ON c.customer_key = f.customer_id
LEFT JOIN {{store_dim_load}} s ON s.store_id = f.store_id
GROUP BY ALL
