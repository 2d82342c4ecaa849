SELECT s.channel, s.sale_id, s.sale_date, s.amount_cents, h.version AS customer_version,
       h.is_preferred, h.shipping_state, p.price_cents AS catalogue_cents
FROM {{sales_harmonize}} s
LEFT JOIN {{customer_dim_history}} h
       ON h.customer_key = s.customer_id AND h.effective_date <= s.sale_date
LEFT JOIN {{product_price_history}} p
       ON p.product_id = s.product_id AND p.valid_from::DATE <= s.sale_date
QUALIFY row_number() OVER (
    PARTITION BY s.channel, s.sale_id ORDER BY h.version DESC, p.period_number DESC) = 1
