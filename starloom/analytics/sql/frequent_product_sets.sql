WITH contents AS (
    SELECT * FROM {{basket_contents}}
), triples AS (
    SELECT a.order_id, [a.product_id, b.product_id, c.product_id] AS products
    FROM contents a
    JOIN contents b ON b.order_id = a.order_id AND b.product_id > a.product_id
    JOIN contents c ON c.order_id = a.order_id AND c.product_id > b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id, c.product_id) >= 5
), occurrences AS (
    SELECT products FROM triples
    UNION ALL
    SELECT list_append(products, product_id) FROM triples JOIN contents USING (order_id)
    WHERE product_id > products[3]
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM contents) AS support
FROM occurrences GROUP BY products HAVING count(*) >= 5
