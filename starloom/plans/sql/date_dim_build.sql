WITH seen (seen_on) AS (
    SELECT order_execution_time::DATE FROM ecom_order
    UNION ALL
    SELECT store_sales_transaction_date FROM store_sales
), days (d) AS (
    SELECT unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE FROM seen
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS calendar_year,
       quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month,
       day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week, isodow(d) >= 6 AS is_weekend,
       date_trunc('week', d)::DATE AS week_start, isoyear(d)::INT AS iso_year,
       week(d)::INT AS iso_week
FROM days
