WITH address_rows AS (
    SELECT * FROM {{current_addresses}}
), suppliers AS (
    SELECT supplier_id, string_split(supplier_address, ',') AS parts,
           regexp_extract_all(parts[-1], '[^[:space:]]+') AS tokens,
           len(parts) >= 3 AND len(tokens) = 2 AS is_usable
    FROM {{current_suppliers}}
), raw (source_table, location_id, raw_city, raw_state, raw_zip) AS (
    SELECT 'customer_address', customer_address_id, fields.city, fields.state, fields.zip
    FROM {{split_addresses}}
    UNION ALL
    SELECT 'store_location', store_location_id, store_location_city, store_location_state,
           store_location_zip_code
    FROM {{current_store_locations}}
    UNION ALL
    SELECT 'product_supplier', supplier_id, if(is_usable, parts[-2], NULL),
           if(is_usable, tokens[1], NULL), if(is_usable, tokens[2], NULL)
    FROM suppliers
), tidy AS (
    SELECT *, upper(regexp_replace(raw_state, '[.[:space:]]', '', 'g')) AS letters,
           regexp_replace(raw_zip, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS digits
    FROM raw
)
SELECT source_table, location_id,
       nullif(upper(array_to_string(regexp_extract_all(raw_city, '[^[:space:]]+'), ' ')), '')
           AS city,
       CASE WHEN regexp_full_match(letters, '[A-Z]{2}') THEN letters END AS state,
       CASE WHEN regexp_full_match(digits, '[0-9]{3,5}(-[0-9]{4})?')
            THEN lpad(split_part(digits, '-', 1), 5, '0') END AS zip,
       city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL AS is_complete
FROM tidy
