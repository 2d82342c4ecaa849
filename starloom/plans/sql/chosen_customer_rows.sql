-- Per customer and batch: the latest account row, and the fields of the latest billing and shipping
-- address. The including statement defines account_rows and address_rows.
WITH accounts AS (
    SELECT *,
           upper(regexp_replace(customer_referral_type, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
               AS referral_code,
           CASE WHEN referral_code = 'OA' THEN 'Online Advertising'
                WHEN referral_code = 'AM' THEN 'Affiliate Marketing'
                WHEN referral_code = '' THEN 'None'
                WHEN referral_code IS NOT NULL THEN 'Unknown' END AS referral_type
    FROM account_rows
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, batch_id ORDER BY customer_updated_at DESC) = 1
), latest AS (
    SELECT * FROM {{split_addresses}} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, batch_id, customer_address_type
        ORDER BY customer_address_updated_at DESC, customer_address_id DESC) = 1
), addresses AS (
    SELECT customer_id, batch_id,
           any_value(fields) FILTER (customer_address_type = 'B') AS bill,
           any_value(fields) FILTER (customer_address_type = 'S') AS ship
    FROM latest GROUP BY ALL
)
SELECT *, greatest(customer_updated_at, bill.updated_at, ship.updated_at)::DATE AS last_update_date
FROM accounts FULL JOIN addresses USING (customer_id, batch_id)
