WITH weighted AS (
    SELECT sale_id, order_id, amount_cents,
           round(if(order_shipping_cost > 0 AND order_shipping_cost < 1e9,
                    order_shipping_cost * 100, 0))::HUGEINT AS order_cost,
           CASE WHEN amount_cents > 0 THEN amount_cents
                WHEN max(amount_cents) OVER (PARTITION BY order_id) > 0 THEN 0
                ELSE 1 END AS weight
    FROM {{sales_harmonize}} JOIN {{current_orders}} USING (order_id)
), shares AS (
    SELECT *, order_cost * weight // sum(weight) OVER own AS whole_cents,
           order_cost * weight % sum(weight) OVER own AS remainder
    FROM weighted WINDOW own AS (PARTITION BY order_id)
)
SELECT sale_id, order_id, amount_cents,
       (whole_cents + (row_number() OVER (own ORDER BY remainder DESC, sale_id)
                       <= order_cost - sum(whole_cents) OVER own)::INT)::BIGINT AS shipping_cents
FROM shares WINDOW own AS (PARTITION BY order_id)
