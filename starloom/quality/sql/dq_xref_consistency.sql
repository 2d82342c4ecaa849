SELECT 'ecom_order' AS source_table, order_id AS row_id,
       order_shipping_address_id AS referenced_id, customer_id, NULL::DOUBLE AS unit_price
FROM {{current_orders}} o
WHERE customer_id IS NOT NULL
  AND order_shipping_address_id IN (SELECT customer_address_id FROM customer_address)
  AND NOT EXISTS (SELECT 1 FROM customer_address a
                  WHERE a.customer_address_id = o.order_shipping_address_id
                    AND a.customer_id = o.customer_id)
UNION ALL
SELECT if(channel = 'web', 'order_line_item', 'store_sales'), sale_id, product_id, NULL, unit_price
FROM {{sales_log}} s
WHERE recency = 1 AND unit_price IS NOT NULL
  AND product_id IN (SELECT product_id FROM product)
  AND NOT EXISTS (SELECT 1 FROM product p
                  WHERE p.product_id = s.product_id
                    AND abs(p.product_unit_cost - s.unit_price) < 0.005::DOUBLE)
