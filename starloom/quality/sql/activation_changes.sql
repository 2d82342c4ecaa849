WITH counted AS (
    SELECT * FROM ecom_customer
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, batch_id ORDER BY customer_updated_at DESC) = 1
), turns AS (
    SELECT customer_id, batch_id, if(customer_is_active, 'activated', 'deactivated') AS change_type,
           customer_updated_at::DATE AS change_date
    FROM counted WHERE customer_is_active IS NOT NULL
    QUALIFY customer_is_active
            <> lag(customer_is_active) OVER (PARTITION BY customer_id ORDER BY batch_id)
)
SELECT *, (change_date - lag(change_date) OVER (PARTITION BY customer_id ORDER BY batch_id))::INT
              AS days_since_previous
FROM turns
