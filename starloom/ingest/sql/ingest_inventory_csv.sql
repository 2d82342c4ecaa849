WITH split AS (
    SELECT record_id, batch_id,
           regexp_full_match(payload || ',', '(("([^"]|"")*"|[^,"]*),){10}') AS has_ten_fields,
           [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(payload || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM landing_feed
    WHERE source_system = 'inventory'
      AND NOT coalesce(starts_with(payload, 'inventory_event_id,'), false)
), typed AS (
    SELECT *,
           [try_cast(nullif(regexp_extract(cell, '^[+-]?[0-9]+$'), '') AS BIGINT) FOR cell IN f]
               AS n,
           [try_strptime(
                regexp_extract(cell, '^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d:\d\d$'),
                ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S']) FOR cell IN f] AS t
    FROM split
), accepted AS (
    SELECT record_id, n[1] AS inventory_event_id, f[2] AS inventory_event_type,
           n[3] AS inventory_product_id, n[4] AS inventory_supplier_id,
           n[5] AS inventory_warehouse_id, n[6] AS inventory_quantity,
           f[7] AS inventory_ship_address, n[8] AS inventory_ship_customer_id,
           t[9] AS inventory_inserted_at, t[10] AS inventory_updated_at
    FROM typed
    WHERE has_ten_fields AND n[1] IS NOT NULL AND t[9] IS NOT NULL AND t[10] IS NOT NULL
      AND list_bool_and([f[i] IS NULL OR n[i] IS NOT NULL FOR i IN [3, 4, 5, 6, 8]])
)
SELECT s.record_id, s.batch_id, a.record_id IS NOT NULL AS accepted, a.* EXCLUDE (record_id)
FROM split s LEFT JOIN accepted a ON a.record_id = s.record_id
