WITH ledger AS (
    SELECT * FROM {{stock_ledger}}
), month_ends AS (
    SELECT product_id, warehouse_id,
           last_day(unnest(generate_series(
               date_trunc('month', min(movement_date)), DATE '2024-06-01', INTERVAL 1 MONTH)))
               AS month_end
    FROM ledger GROUP BY product_id, warehouse_id
), closing AS (
    SELECT product_id, warehouse_id, month_end, arg_max(on_hand, movement_date) AS on_hand
    FROM month_ends JOIN ledger USING (product_id, warehouse_id)
    WHERE movement_date <= month_end GROUP BY ALL
)
SELECT c.*, arg_max(p.price_cents, p.period_number) AS catalogue_cents,
       greatest(c.on_hand, 0) * catalogue_cents AS value_cents
FROM closing c
LEFT JOIN {{product_price_history}} p
       ON p.product_id = c.product_id AND p.valid_from::DATE <= c.month_end
GROUP BY 1, 2, 3, 4
