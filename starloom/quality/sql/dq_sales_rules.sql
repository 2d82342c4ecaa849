WITH sales AS (
    SELECT s.*, if(is_return, -quantity, quantity) AS units,
           if(is_return, -amount_cents, amount_cents) AS paid,
           opened_date, closed_date, introduced_date
    FROM {{sales_harmonize}} s
    LEFT JOIN {{store_dim_load}} USING (store_id)
    LEFT JOIN {{product_dim_load}} USING (product_id)
)
SELECT channel, sale_id, 'missing_value' AS rule_name FROM sales
WHERE sale_date IS NULL OR product_id IS NULL OR units IS NULL OR list_cents IS NULL OR paid IS NULL
UNION ALL
SELECT channel, sale_id, 'bad_quantity' FROM sales WHERE units <= 0
UNION ALL
SELECT channel, sale_id, 'overcharged' FROM sales
WHERE units > 0 AND paid > units::HUGEINT * list_cents
UNION ALL
SELECT channel, sale_id, 'store_not_open' FROM sales
WHERE sale_date < opened_date OR sale_date > closed_date
UNION ALL
SELECT channel, sale_id, 'before_introduction' FROM sales WHERE sale_date < introduced_date
