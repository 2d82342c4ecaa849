-- The source tables are shadowed by their runnable batches.
WITH runnable AS MATERIALIZED (SELECT batch_id FROM {{cycle_readiness}} WHERE is_runnable)
SELECT *, (SELECT max(batch_id) FROM runnable) AS last_batch_id
FROM (
    WITH ecom_customer AS (FROM main.ecom_customer SEMI JOIN runnable USING (batch_id)),
         customer_address AS (FROM main.customer_address SEMI JOIN runnable USING (batch_id)),
         ecom_order AS (FROM main.ecom_order SEMI JOIN runnable USING (batch_id)),
         order_line_item AS (FROM main.order_line_item SEMI JOIN runnable USING (batch_id)),
         product AS (FROM main.product SEMI JOIN runnable USING (batch_id)),
         retail_store AS (FROM main.retail_store SEMI JOIN runnable USING (batch_id)),
         store_sales AS (FROM main.store_sales SEMI JOIN runnable USING (batch_id))
    SELECT 'sales_fact' AS table_name, count(*) AS row_count, max(date_key)::BIGINT AS max_key,
           coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents,
           count(*) FILTER (product_sk = 0 OR customer_sk = 0) AS unresolved_rows
    FROM {{sales_fact_load}}
    UNION ALL
    SELECT 'customer_dim', count(*), max(surrogate_key), NULL, NULL FROM {{warehouse_run}}
    UNION ALL
    SELECT 'product_dim', count(*), max(surrogate_key), NULL, NULL FROM {{product_dim_load}}
    UNION ALL
    SELECT 'store_dim', count(*), max(surrogate_key), NULL, NULL FROM {{store_dim_load}}
    UNION ALL
    SELECT 'date_dim', count(*), max(date_key), NULL, NULL FROM {{date_dim_build}}
)
