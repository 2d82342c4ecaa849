SELECT surrogate_key, customer_key, 'repeated_customer_key' AS rule_name FROM customer_dim_prior
QUALIFY count(*) OVER (PARTITION BY customer_key) > 1
UNION ALL
SELECT surrogate_key, customer_key, 'repeated_surrogate_key' FROM customer_dim_prior
QUALIFY count(*) OVER (PARTITION BY surrogate_key) > 1
UNION ALL
SELECT surrogate_key, customer_key, 'not_current' FROM customer_dim_prior
WHERE NOT is_current_row OR expiration_date <> DATE '2099-12-31'
UNION ALL
SELECT surrogate_key, customer_key, 'active_but_deactivated' FROM customer_dim_prior
WHERE is_active AND deactivation_date <> DATE '2099-12-31'
UNION ALL
SELECT surrogate_key, customer_key, 'dates_out_of_order' FROM customer_dim_prior
WHERE activation_date < start_date OR deactivation_date < activation_date
UNION ALL
SELECT surrogate_key, customer_key, 'null_address' FROM customer_dim_prior
WHERE billing_name || billing_street_number || billing_city || billing_state || billing_zip
      || shipping_name || shipping_street_number || shipping_city || shipping_state || shipping_zip
      IS NULL
