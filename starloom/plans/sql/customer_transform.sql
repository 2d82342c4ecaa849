WITH account_rows AS (SELECT * FROM ecom_customer),
     address_rows AS (SELECT * FROM customer_address)
SELECT customer_id AS customer_key, batch_id, customer_name AS name, customer_user_id AS user_id,
       customer_password AS password, customer_email AS email, customer_sex AS sex,
       customer_date_of_birth AS date_of_birth, customer_loyalty_number AS loyalty_number,
       customer_credit_card_number AS credit_card_number, customer_is_preferred AS is_preferred,
       customer_is_active AS is_active, referral_type,
       customer_inserted_at::DATE AS account_inserted_on,
       customer_updated_at::DATE AS account_updated_on,
       bill.name AS billing_name, bill.street AS billing_street_number, bill.city AS billing_city,
       bill.state AS billing_state, bill.zip AS billing_zip,
       ship.name AS shipping_name, ship.street AS shipping_street_number,
       ship.city AS shipping_city, ship.state AS shipping_state, ship.zip AS shipping_zip,
       last_update_date
FROM {{chosen_customer_rows}}
