SELECT * FROM product_supplier
QUALIFY row_number() OVER (
    PARTITION BY supplier_id ORDER BY batch_id DESC, supplier_updated_at DESC) = 1
