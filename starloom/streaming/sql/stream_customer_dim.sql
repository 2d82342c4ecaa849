-- Drained, the stream gives what the batch run gives.
SELECT * FROM {{warehouse_run}}
