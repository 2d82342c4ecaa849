WITH events AS (
    SELECT order_id, order_execution_time, bool_or(order_cancelled) AS was_cancelled
    FROM ecom_order WHERE order_execution_time IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, order_execution_time)
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           was_cancelled
    FROM events
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS orders,
       count(*) FILTER (was_cancelled) AS ever_cancelled
FROM placed GROUP BY window_start
