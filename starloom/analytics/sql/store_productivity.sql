WITH stores AS (
    SELECT store_id, state, number_of_employees, sq_footage,
           coalesce(sum(amount_cents), 0)::BIGINT AS net_cents,
           count(DISTINCT sale_date) AS trading_days
    FROM {{store_dim_load}} LEFT JOIN {{sales_harmonize}} USING (store_id)
    GROUP BY ALL
)
SELECT store_id, state, net_cents, trading_days,
       CASE WHEN trading_days > 0 THEN net_cents / trading_days END AS cents_per_day,
       CASE WHEN number_of_employees > 0 THEN net_cents / number_of_employees END
           AS cents_per_employee,
       CASE WHEN sq_footage > 0 AND isfinite(sq_footage) THEN net_cents / sq_footage END
           AS cents_per_sq_foot,
       rank() OVER (PARTITION BY state ORDER BY net_cents DESC)::INT AS state_rank
FROM stores
