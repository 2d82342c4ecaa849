SELECT * EXCLUDE (batch_id) FROM {{customer_states}}
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY batch_id DESC NULLS LAST) = 1
