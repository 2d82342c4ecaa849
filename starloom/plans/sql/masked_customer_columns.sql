-- The masked dimension with the clean email in place of its token.
SELECT surrogate_key,
       nullif(lower(regexp_replace(email, '^[[:space:]]+|[[:space:]]+$', '', 'g')), '')
           AS clean_email,
       CASE WHEN contains(clean_email, '@') THEN string_split(clean_email, '@')[-1] END
           AS email_domain,
       CASE WHEN length(credit_card_number) >= 8 THEN right(credit_card_number, 4) END
           AS card_last4,
       year(date_of_birth)::INT AS birth_year, referral_type, is_preferred, is_active,
       shipping_state,
       CASE WHEN regexp_matches(shipping_zip, '^[0-9]{5}') THEN left(shipping_zip, 3) END
           AS shipping_zip3
FROM customer_dim_prior
