-- Every row of both sales logs, signed and in cents. A line's current row has recency 1.
WITH unsigned AS (
    SELECT 'web' AS channel, order_line_item_id AS sale_id, order_id,
           NULL::DATE AS till_date, NULL::BIGINT AS loyalty_number, NULL::BIGINT AS store_id,
           order_line_item_product_id AS product_id, false AS is_return,
           order_line_item_quantity AS units, order_line_item_unit_price AS unit_price,
           order_line_item_total_price AS total_price,
           batch_id, order_line_item_updated_at AS updated_at
    FROM order_line_item
    UNION ALL
    SELECT 'store', store_sales_id, NULL,
           store_sales_transaction_date, store_sales_loyalty_number, store_sales_store_id,
           store_sales_product_id,
           coalesce(regexp_full_match(
               store_sales_transaction_type, '[[:space:]]*return[[:space:]]*', 'i'), false),
           store_sales_quantity, store_sales_unit_price, store_sales_total_price,
           batch_id, store_sales_updated_at
    FROM store_sales
)
SELECT *,
       if(is_return, -1, 1) * units AS quantity,
       round(CASE WHEN abs(unit_price) < 1e9 THEN unit_price * 100 END)::BIGINT AS list_cents,
       if(is_return, -1, 1)
           * round(CASE WHEN abs(total_price) < 1e9 THEN total_price * 100 END)::BIGINT
           AS amount_cents,
       row_number() OVER (PARTITION BY channel, sale_id ORDER BY batch_id DESC, updated_at DESC)
           AS recency
FROM unsigned
