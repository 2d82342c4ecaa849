SELECT * FROM ecom_order
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY batch_id DESC, order_line_item_updated_at DESC) = 1
