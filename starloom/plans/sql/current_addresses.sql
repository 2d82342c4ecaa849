SELECT * FROM customer_address
QUALIFY row_number() OVER (
    PARTITION BY customer_address_id ORDER BY batch_id DESC, customer_address_updated_at DESC) = 1
