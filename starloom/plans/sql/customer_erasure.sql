WITH holders AS (
    SELECT customer_loyalty_number AS store_sales_loyalty_number, min(customer_id) AS customer_id
    FROM ecom_customer GROUP BY ALL
), dimension_rows AS (
    SELECT 'customer_dim' AS stored_table, * FROM {{warehouse_run}}
    UNION ALL BY NAME
    SELECT 'customer_history' AS stored_table, * FROM {{customer_dim_history}}
), held (stored_table, customer_id, cells, amount_cents) AS (
    SELECT 'ecom_customer', customer_id,
           [customer_name, customer_user_id, customer_password, customer_email, customer_sex,
            customer_date_of_birth::VARCHAR, customer_credit_card_number], NULL
    FROM (SELECT DISTINCT * FROM ecom_customer)
    UNION ALL
    SELECT 'customer_address', customer_id, [a.customer_address], NULL
    FROM (SELECT DISTINCT * FROM customer_address) a
    UNION ALL
    SELECT 'ecom_order', customer_id, [order_special_instructions], NULL
    FROM (SELECT DISTINCT * FROM ecom_order)
    UNION ALL
    SELECT 'inventory', inventory_ship_customer_id, [inventory_ship_address], NULL
    FROM (SELECT DISTINCT * FROM inventory)
    UNION ALL
    SELECT 'store_sales', customer_id, [store_sales_cc_number], NULL
    FROM (SELECT DISTINCT * FROM store_sales) JOIN holders USING (store_sales_loyalty_number)
    UNION ALL
    SELECT stored_table, customer_key,
           [name, user_id, password, email, sex, date_of_birth::VARCHAR, credit_card_number,
            billing_name, billing_street_number, billing_city, billing_state, billing_zip,
            shipping_name, shipping_street_number, shipping_city, shipping_state, shipping_zip], NULL
    FROM dimension_rows
    UNION ALL
    SELECT 'quarantine', customer_id, [q.customer_address], NULL FROM {{dq_bad_address}} q
    UNION ALL
    SELECT 'sales_fact', customer_id, [], coalesce(amount_cents, 0)
    FROM {{sales_harmonize}} WHERE customer_id IN (SELECT customer_id FROM ecom_customer)
), judged AS (
    SELECT *, coalesce(customer_id IN (SELECT customer_id FROM erasure_request), false) AS is_erased
    FROM held WHERE customer_id IS NOT NULL
)
SELECT stored_table, customer_id, is_erased, count(*) AS row_count,
       sum(CASE WHEN is_erased THEN 0 ELSE list_count(cells) END)::BIGINT AS personal_values,
       sum(amount_cents)::BIGINT AS amount_cents
FROM judged GROUP BY stored_table, customer_id, is_erased
