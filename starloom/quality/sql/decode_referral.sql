SELECT customer_referral_type AS referral_code,
       CASE WHEN regexp_full_match(referral_code, '[[:space:]]*oa[[:space:]]*', 'i')
                THEN 'Online Advertising'
            WHEN regexp_full_match(referral_code, '[[:space:]]*am[[:space:]]*', 'i')
                THEN 'Affiliate Marketing'
            WHEN regexp_full_match(referral_code, '[[:space:]]*') THEN 'None'
            WHEN referral_code IS NOT NULL THEN 'Unknown' END AS referral_type,
       count(*) AS row_count, min(batch_id) AS first_batch_id
FROM ecom_customer GROUP BY customer_referral_type
