SELECT p.child_table, p.parent_id, p.batch_id,
       count(DISTINCT c.child_id) FILTER (c.batch_id = p.batch_id) AS batch_children,
       count(DISTINCT c.child_id) FILTER (c.batch_id <= p.batch_id) AS children_so_far
FROM {{parent_batches}} p
LEFT JOIN {{child_rows}} c USING (child_table, parent_id)
GROUP BY p.child_table, p.parent_id, p.batch_id
