WITH tills AS (
    FROM store_sales
    QUALIFY row_number() OVER (
        PARTITION BY store_sales_id ORDER BY batch_id DESC, store_sales_updated_at DESC) = 1
)
SELECT min(sale_id) AS receipt_id, store_id, customer_id, store_sales_inserted_at AS entered_at,
       count(*) AS line_count, count(*) FILTER (is_return) AS return_count,
       coalesce(array_to_string(list_sort(list_distinct(list(product_id) FILTER (NOT is_return))), ','), '')
           AS product_ids,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount_cents), 0)::BIGINT AS net_cents
FROM {{sales_harmonize}} JOIN tills ON channel = 'store' AND sale_id = store_sales_id
GROUP BY store_id, customer_id, entered_at, store_sales_loyalty_number, store_sales_cc_number
