WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, unnest(['email', 'card', 'loyalty']) AS kind,
           regexp_replace(
               unnest([lower(customer_email), customer_credit_card_number,
                       customer_loyalty_number::VARCHAR]),
               '^[[:space:]]+|[[:space:]]+$', '', 'g') AS identifier
    FROM ecom_customer
), telling AS (
    SELECT * FROM holdings WHERE identifier <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, identifier) <= 10
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM telling a JOIN telling b USING (kind, identifier)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM ecom_customer
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS master_customer_id, count(DISTINCT reached) AS group_size
FROM reach GROUP BY customer_id
