WITH issued AS (
    SELECT customer_loyalty_number AS loyalty_number, min(customer_id) AS customer_id,
           count(DISTINCT customer_id) AS accounts
    FROM ecom_customer WHERE customer_loyalty_number IS NOT NULL GROUP BY 1
), shown AS (
    SELECT * FROM {{sales_log}} WHERE recency = 1 AND loyalty_number IS NOT NULL
)
SELECT loyalty_number, customer_id, coalesce(accounts, 0) AS accounts, count(sale_id) AS till_lines,
       count(DISTINCT store_id) AS stores, coalesce(sum(amount_cents), 0)::BIGINT AS net_cents,
       max(till_date) AS last_used_date
FROM issued FULL JOIN shown USING (loyalty_number)
GROUP BY 1, 2, 3
