WITH customers AS (
    SELECT customer_key AS customer_id, coalesce(referral_type, 'N/A') AS referral_type, is_active,
           2024 - year(date_of_birth) - (strftime(date_of_birth, '%m-%d') > '07-01')::INT AS age
    FROM {{warehouse_run}}
)
SELECT referral_type,
       CASE WHEN age BETWEEN 0 AND 24 THEN '0-24'
            WHEN age BETWEEN 25 AND 44 THEN '25-44'
            WHEN age BETWEEN 45 AND 64 THEN '45-64'
            WHEN age BETWEEN 65 AND 110 THEN '65-110'
            ELSE 'N/A' END AS age_cohort,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (is_active) AS active_customers,
       count(DISTINCT customer_id) FILTER (NOT is_return) AS buyers,
       coalesce(sum(amount_cents), 0)::BIGINT AS net_cents,
       net_cents / count(DISTINCT customer_id) AS cents_per_customer
FROM customers LEFT JOIN {{sales_harmonize}} USING (customer_id)
GROUP BY 1, 2
