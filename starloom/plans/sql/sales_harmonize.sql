SELECT s.channel, s.sale_id, s.order_id,
       coalesce(s.till_date, o.order_execution_time::DATE) AS sale_date,
       coalesce(o.customer_id, (SELECT min(c.customer_id) FROM ecom_customer c
                                WHERE c.customer_loyalty_number = s.loyalty_number)) AS customer_id,
       s.product_id, s.store_id, s.is_return, s.quantity, s.list_cents, s.amount_cents
FROM {{sales_log}} s
LEFT JOIN {{current_orders}} o ON o.order_id = s.order_id
WHERE s.recency = 1
  AND (s.channel = 'store' OR (o.order_id IS NOT NULL AND o.order_cancelled IS NOT TRUE))
