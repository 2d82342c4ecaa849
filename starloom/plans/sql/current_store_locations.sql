SELECT * FROM store_location
QUALIFY row_number() OVER (
    PARTITION BY store_location_id ORDER BY batch_id DESC, store_updated_at DESC) = 1
