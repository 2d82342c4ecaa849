WITH events AS (
    SELECT DISTINCT customer_id, order_id, order_execution_time AS ordered_at
    FROM ecom_order WHERE customer_id IS NOT NULL AND order_execution_time IS NOT NULL
), gaps AS (
    SELECT *, ordered_at > lag(ordered_at) OVER own + INTERVAL 30 MINUTE AS follows_gap
    FROM events WINDOW own AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER own AS session_number
    FROM gaps WINDOW own AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)
)
SELECT customer_id, min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
       count(DISTINCT order_id) AS order_count, min(order_id) AS lowest_order_id
FROM numbered GROUP BY customer_id, session_number HAVING order_count >= 2
