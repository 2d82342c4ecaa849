WITH bought AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM {{purchases}}
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_later, cohort_size,
       count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention,
       coalesce(sum(amount_cents), 0)::BIGINT AS spend_cents
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
