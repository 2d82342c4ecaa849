WITH emails AS (SELECT email FROM {{warehouse_run}})
SELECT pattern,
       (SELECT count(*) FROM emails WHERE email LIKE pattern) AS matching,
       (SELECT count(*) FROM emails WHERE email NOT LIKE pattern) AS not_matching,
       (SELECT count(*) FROM emails WHERE email IS NULL) AS missing
FROM unnest(['%_UPD', '%_@_%._%', '%+%@%', '%.example', '% %']) AS patterns (pattern)
