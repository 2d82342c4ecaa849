SELECT * FROM order_line_item
QUALIFY row_number() OVER (
    PARTITION BY order_line_item_id ORDER BY batch_id DESC, order_line_item_updated_at DESC) = 1
