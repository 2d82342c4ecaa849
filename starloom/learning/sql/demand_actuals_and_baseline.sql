-- The forecast's rows without the forecast itself.
WITH demand AS (
    SELECT channel, category, sale_date - DATE '2024-06-03' AS day_number, sum(quantity) AS units
    FROM {{categorized_sales}} WHERE NOT is_return AND sale_date IS NOT NULL AND quantity > 0
    GROUP BY ALL
), series AS (
    SELECT channel, category, sum(if(day_number >= -112, units, 0)) / 112 AS baseline_units,
           unnest(range(28)) AS day_number
    FROM demand WHERE demand.day_number < 0 GROUP BY channel, category
)
SELECT channel, category, DATE '2024-06-03' + day_number::INT AS forecast_date,
       coalesce(units, 0)::BIGINT AS actual_units, baseline_units
FROM series LEFT JOIN demand USING (channel, category, day_number)
