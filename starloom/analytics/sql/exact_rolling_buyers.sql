-- The true counts behind the estimates of distinct buyers.
WITH bought AS (
    SELECT * FROM {{categorized_sales}}
    WHERE NOT is_return AND customer_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT d.category, d.sale_date, count(*) AS purchase_lines, count(DISTINCT customer_id) AS buyers
FROM (SELECT DISTINCT category, sale_date FROM bought) d
JOIN bought b ON b.category = d.category AND d.sale_date - b.sale_date BETWEEN 0 AND 27
GROUP BY ALL
