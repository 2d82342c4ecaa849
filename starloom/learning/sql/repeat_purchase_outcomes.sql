-- The scored buyers without their scores.
WITH bought AS (SELECT customer_id, sale_date - DATE '2024-06-03' AS day_number FROM {{purchases}})
SELECT customer_id, -max(day_number) FILTER (day_number < 0)::INT AS recency_days,
       count(DISTINCT day_number) FILTER (day_number < 0) AS purchase_days,
       bool_or(day_number BETWEEN 0 AND 27) AS bought_again
FROM bought GROUP BY customer_id HAVING min(day_number) < 0
