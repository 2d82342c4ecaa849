WITH counted AS (
    SELECT * FROM product
    QUALIFY row_number() OVER (
        PARTITION BY product_id, product_updated_at ORDER BY batch_id DESC) = 1
), priced AS (
    SELECT product_id, product_updated_at AS valid_from,
           round(product_unit_cost * 100)::BIGINT AS price_cents
    FROM counted WHERE abs(product_unit_cost) < 1e9
), beginnings AS (
    SELECT *, lag(price_cents) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_cents
    FROM priced QUALIFY price_cents IS DISTINCT FROM previous_cents
)
SELECT product_id, row_number() OVER own::INT AS period_number, valid_from,
       lead(valid_from) OVER own AS valid_to, price_cents, previous_cents
FROM beginnings WINDOW own AS (PARTITION BY product_id ORDER BY valid_from)
