WITH paired AS (
    SELECT p.*, quantity, amount_cents, sale_date - valid_from::DATE AS days_after
    FROM {{product_price_history}} p
    LEFT JOIN {{sales_harmonize}} s ON s.product_id = p.product_id AND NOT s.is_return
    WHERE period_number > 1
)
SELECT product_id, period_number, valid_from::DATE AS change_date, previous_cents, price_cents,
       coalesce(sum(quantity) FILTER (days_after BETWEEN -14 AND -1), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (days_after BETWEEN 1 AND 14), 0)::BIGINT AS units_after,
       coalesce(sum(amount_cents) FILTER (days_after BETWEEN -14 AND -1), 0)::BIGINT
           AS cents_before,
       coalesce(sum(amount_cents) FILTER (days_after BETWEEN 1 AND 14), 0)::BIGINT AS cents_after,
       CASE WHEN units_before > 0 THEN units_after / units_before END AS unit_ratio
FROM paired GROUP BY 1, 2, 3, 4, 5
