-- Each customer's dimension row at the start (batch_id null) and after every batch that names
-- them. The including statement defines start_rows, account_rows and address_rows.
WITH inserts AS (
    SELECT customer_id, min(batch_id) AS first_batch,
           (SELECT coalesce(max(surrogate_key), 0) FROM start_rows)
               + row_number() OVER (ORDER BY min(batch_id), customer_id) AS new_key
    FROM account_rows WHERE customer_id NOT IN (SELECT customer_key FROM start_rows)
    GROUP BY customer_id
), steps AS (
    SELECT *, batch_id = first_batch AS is_new, if(batch_id = first_batch, 'N/A', NULL) AS filler,
           coalesce(
               lag(customer_is_active IGNORE NULLS) OVER (
                   PARTITION BY customer_id ORDER BY batch_id),
               (SELECT is_active FROM start_rows WHERE customer_key = customer_id)) AS was_active
    FROM {{chosen_customer_rows}}
    LEFT JOIN inserts USING (customer_id)
    WHERE batch_id >= first_batch OR customer_id IN (SELECT customer_key FROM start_rows)
), supplied AS (
    SELECT *, NULL::BIGINT AS batch_id FROM start_rows
    UNION ALL
    SELECT new_key, if(is_new, DATE '2020-10-10', NULL), if(is_new, DATE '2099-12-31', NULL),
           if(is_new, true, NULL), customer_id, customer_name, customer_user_id, customer_password,
           customer_email, referral_type, customer_sex, customer_date_of_birth, filler,
           customer_loyalty_number, customer_credit_card_number, customer_is_preferred,
           customer_is_active,
           CASE WHEN is_new THEN customer_inserted_at::DATE
                WHEN customer_is_active AND NOT was_active THEN customer_updated_at::DATE END,
           CASE WHEN is_new OR (customer_is_active AND NOT was_active) THEN DATE '2099-12-31'
                WHEN was_active AND NOT customer_is_active THEN customer_updated_at::DATE END,
           if(is_new, customer_inserted_at::DATE, NULL), last_update_date,
           coalesce(bill.name, filler), coalesce(bill.street, filler), coalesce(bill.city, filler),
           coalesce(bill.state, filler), coalesce(bill.zip, filler),
           coalesce(ship.name, filler), coalesce(ship.street, filler), coalesce(ship.city, filler),
           coalesce(ship.state, filler), coalesce(ship.zip, filler),
           batch_id
    FROM steps
)
SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (
           PARTITION BY customer_key ORDER BY batch_id NULLS FIRST ROWS UNBOUNDED PRECEDING)
FROM supplied
