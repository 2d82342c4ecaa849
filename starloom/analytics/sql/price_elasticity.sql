WITH observed AS (
    SELECT category, product_id, ln(amount_cents / quantity) AS x, ln(quantity) AS y
    FROM {{categorized_sales}}
    WHERE is_known_product AND NOT is_return AND quantity > 0 AND amount_cents > 0
      AND amount_cents <= quantity::HUGEINT * list_cents
), centred AS (
    SELECT category, product_id, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy,
           min(x) OVER own < max(x) OVER own AS price_varies
    FROM observed WINDOW own AS (PARTITION BY product_id)
)
SELECT category, count(*) AS observations, count(DISTINCT product_id) AS products,
       CASE WHEN bool_or(price_varies) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred GROUP BY category
