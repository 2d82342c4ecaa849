WITH buyers AS (
    SELECT customer_id, (DATE '2024-07-01' - max(sale_date))::INT AS recency_days,
           count(DISTINCT sale_date) AS purchase_days,
           coalesce(sum(amount_cents), 0)::BIGINT AS spend_cents
    FROM {{purchases}} WHERE sale_date < DATE '2024-07-01' GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT
           AS monetary_score
FROM buyers
