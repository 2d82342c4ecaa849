WITH address_rows AS (SELECT * FROM {{current_addresses}})
SELECT customer_address_id, customer_id, fields.name, fields.street AS street_number, fields.city,
       fields.state, fields.zip, reason AS defect
FROM {{split_addresses}}
