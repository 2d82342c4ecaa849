WITH ledger AS (
    SELECT * FROM {{stock_ledger}}
), empty_days AS (
    SELECT *, (SELECT min(n.movement_date) FROM ledger n
               WHERE n.product_id = d.product_id AND n.warehouse_id = d.warehouse_id
                 AND n.movement_date > d.movement_date AND n.on_hand > 0) AS end_date
    FROM ledger d WHERE on_hand <= 0
)
SELECT product_id, warehouse_id, min(movement_date) AS start_date, end_date,
       (end_date - min(movement_date))::INT AS days_out, min(on_hand) AS lowest_on_hand,
       sum(shipped)::BIGINT AS shipped_units
FROM empty_days GROUP BY product_id, warehouse_id, end_date
