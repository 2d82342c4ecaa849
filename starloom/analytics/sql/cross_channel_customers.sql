WITH bought AS (
    SELECT * FROM {{purchases}}
), usual AS (
    SELECT customer_id, store_id AS usual_store_id FROM bought WHERE store_id IS NOT NULL
    GROUP BY customer_id, store_id
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY count(DISTINCT sale_date) DESC, store_id) = 1
)
SELECT customer_id,
       min(sale_date) FILTER (channel = 'web') AS first_web_date,
       min(sale_date) FILTER (channel = 'store') AS first_store_date,
       CASE WHEN first_store_date IS NULL THEN 'web_only'
            WHEN first_web_date IS NULL THEN 'store_only'
            WHEN first_web_date < first_store_date THEN 'web_first'
            WHEN first_web_date = first_store_date THEN 'same_day'
            ELSE 'store_first' END AS journey,
       coalesce(sum(amount_cents) FILTER (channel = 'web'), 0)::BIGINT AS web_cents,
       coalesce(sum(amount_cents) FILTER (channel = 'store'), 0)::BIGINT AS store_cents,
       usual_store_id
FROM bought LEFT JOIN usual USING (customer_id)
GROUP BY customer_id, usual_store_id
