WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id,
           unnest([product_b, product_a]) AS neighbour, pair_baskets AS weight
    FROM {{basket_pairs}}
), nodes AS MATERIALIZED (
    SELECT product_id, count(*) AS neighbours, sum(weight)::BIGINT AS strength,
           count(*) OVER () AS n
    FROM arcs GROUP BY product_id
), scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN arcs USING (product_id) JOIN nodes USING (product_id)
    WHERE iteration < 10 GROUP BY iteration, neighbour, n
)
SELECT product_id, neighbours, strength, score
FROM nodes JOIN scores USING (product_id) WHERE iteration = 10
