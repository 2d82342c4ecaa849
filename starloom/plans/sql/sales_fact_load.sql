WITH customers AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(batch_id), customer_id) AS sk
    FROM ecom_customer GROUP BY customer_id
), products AS (
    SELECT product_id, row_number() OVER (ORDER BY min(batch_id), product_id) AS sk
    FROM product GROUP BY product_id
), stores AS (
    SELECT store_id, row_number() OVER (ORDER BY min(batch_id), store_id) AS sk
    FROM retail_store GROUP BY store_id
)
SELECT channel, sale_id, order_id, coalesce(strftime(sale_date, '%Y%m%d')::INT, 0) AS date_key,
       coalesce(customers.sk, 0) AS customer_sk, coalesce(products.sk, 0) AS product_sk,
       coalesce(stores.sk, 0) AS store_sk, is_return, quantity, list_cents, amount_cents
FROM {{sales_harmonize}}
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
