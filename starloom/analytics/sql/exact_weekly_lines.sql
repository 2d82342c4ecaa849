-- The true counts behind the estimated best sellers.
SELECT *, sum(lines) OVER (PARTITION BY channel, week_start)::BIGINT AS week_lines
FROM (
    SELECT channel, date_trunc('week', sale_date)::DATE AS week_start, product_id, count(*) AS lines
    FROM {{sales_harmonize}}
    WHERE NOT is_return AND sale_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
