"""Source table definitions for the three operational systems, as ingested by the warehouse."""

from starloom.model.tables import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    ForeignKey,
    SourceTable,
    Table,
    columns,
)

PRODUCT = SourceTable(
    "product",
    columns(
        product_id=LONG,
        product_name=TEXT,
        product_description=TEXT,
        product_category=TEXT,
        product_brand=TEXT,
        product_preferred_supplier_id=LONG,
        product_unit_cost=DOUBLE,
        product_dimension_length=DOUBLE,
        product_dimension_width=DOUBLE,
        product_dimension_height=DOUBLE,
        product_introduced_date=DATE,
        product_discontinued=BOOLEAN,
        product_no_longer_offered=BOOLEAN,
        product_inserted_at=TIMESTAMP,
        product_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="inventory",
    key="product_id",
    inserted_at="product_inserted_at",
    updated_at="product_updated_at",
)

SUPPLIER = SourceTable(
    "product_supplier",
    columns(
        supplier_id=LONG,
        supplier_name=TEXT,
        supplier_address=TEXT,
        supplier_primary_contact_name=TEXT,
        supplier_primary_contact_phone=TEXT,
        supplier_secondary_contact_name=TEXT,
        supplier_secondary_contact_phone=TEXT,
        supplier_web_site=TEXT,
        supplier_introduction_date=DATE,
        supplier_is_preferred=BOOLEAN,
        supplier_is_active=BOOLEAN,
        supplier_inserted_at=TIMESTAMP,
        supplier_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="inventory",
    key="supplier_id",
    inserted_at="supplier_inserted_at",
    updated_at="supplier_updated_at",
)

INVENTORY = SourceTable(
    "inventory",
    columns(
        inventory_event_id=LONG,
        inventory_event_type=TEXT,
        inventory_product_id=LONG,
        inventory_supplier_id=LONG,
        inventory_warehouse_id=LONG,
        inventory_quantity=LONG,
        inventory_ship_address=TEXT,
        inventory_ship_customer_id=LONG,
        inventory_inserted_at=TIMESTAMP,
        inventory_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="inventory",
    key="inventory_event_id",
    inserted_at="inventory_inserted_at",
    updated_at="inventory_updated_at",
)

CUSTOMER = SourceTable(
    "ecom_customer",
    columns(
        customer_id=LONG,
        customer_name=TEXT,
        customer_user_id=TEXT,
        customer_password=TEXT,
        customer_email=TEXT,
        customer_referral_type=TEXT,
        customer_sex=TEXT,
        customer_date_of_birth=DATE,
        customer_loyalty_number=LONG,
        customer_credit_card_number=TEXT,
        customer_is_preferred=BOOLEAN,
        customer_is_active=BOOLEAN,
        customer_inserted_at=TIMESTAMP,
        customer_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="ecommerce",
    key="customer_id",
    inserted_at="customer_inserted_at",
    updated_at="customer_updated_at",
)

ADDRESS = SourceTable(
    "customer_address",
    columns(
        customer_id=LONG,
        customer_address_id=LONG,
        customer_address=TEXT,
        customer_address_type=TEXT,
        customer_address_inserted_at=TIMESTAMP,
        customer_address_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="ecommerce",
    key="customer_address_id",
    inserted_at="customer_address_inserted_at",
    updated_at="customer_address_updated_at",
    parent=ForeignKey("customer_id", CUSTOMER, "customer_id"),
    text_limits={"customer_address": 255},
)

# The e-commerce system uses the line item prefix for the order table's audit columns.
ORDER = SourceTable(
    "ecom_order",
    columns(
        order_id=LONG,
        customer_id=LONG,
        order_shipping_address_id=LONG,
        order_special_instructions=TEXT,
        order_shipping_cost=DOUBLE,
        order_execution_time=TIMESTAMP,
        order_cancelled=BOOLEAN,
        order_line_item_inserted_at=TIMESTAMP,
        order_line_item_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="ecommerce",
    key="order_id",
    inserted_at="order_line_item_inserted_at",
    updated_at="order_line_item_updated_at",
    links=(
        ForeignKey("customer_id", ADDRESS, "customer_id"),
        ForeignKey("order_shipping_address_id", ADDRESS, "customer_address_id"),
    ),
    text_limits={"order_special_instructions": 200},
)

ORDER_LINE = SourceTable(
    "order_line_item",
    columns(
        order_line_item_id=LONG,
        order_id=LONG,
        order_line_item_product_id=LONG,
        order_line_item_quantity=LONG,
        order_line_item_unit_price=DOUBLE,
        order_line_item_total_price=DOUBLE,
        order_line_comments=TEXT,
        order_line_item_inserted_at=TIMESTAMP,
        order_line_item_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="ecommerce",
    key="order_line_item_id",
    inserted_at="order_line_item_inserted_at",
    updated_at="order_line_item_updated_at",
    parent=ForeignKey("order_id", ORDER, "order_id"),
    links=(ForeignKey("order_line_item_product_id", PRODUCT, "product_id"),),
)

STORE = SourceTable(
    "retail_store",
    columns(
        store_id=LONG,
        store_name=TEXT,
        store_manager_name=TEXT,
        store_number_of_employees=LONG,
        store_opened_date=DATE,
        store_closed_date=DATE,
        store_inserted_at=TIMESTAMP,
        store_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="instore",
    key="store_id",
    inserted_at="store_inserted_at",
    updated_at="store_updated_at",
)

STORE_LOCATION = SourceTable(
    "store_location",
    columns(
        store_location_id=LONG,
        store_id=LONG,
        store_location_street_address=TEXT,
        store_location_city=TEXT,
        store_location_state=TEXT,
        store_location_zip_code=TEXT,
        store_location_sq_footage=DOUBLE,
        store_inserted_at=TIMESTAMP,
        store_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="instore",
    key="store_location_id",
    inserted_at="store_inserted_at",
    updated_at="store_updated_at",
    parent=ForeignKey("store_id", STORE, "store_id"),
)

POS_LINE = SourceTable(
    "store_sales",
    columns(
        store_sales_id=LONG,
        store_sales_store_id=LONG,
        store_sales_product_id=LONG,
        store_sales_quantity=LONG,
        store_sales_unit_price=DOUBLE,
        store_sales_total_price=DOUBLE,
        store_sales_transaction_type=TEXT,
        store_sales_transaction_date=DATE,
        store_sales_cc_number=TEXT,
        store_sales_loyalty_number=LONG,
        store_sales_inserted_at=TIMESTAMP,
        store_sales_updated_at=TIMESTAMP,
        batch_id=LONG,
    ),
    system="instore",
    key="store_sales_id",
    inserted_at="store_sales_inserted_at",
    updated_at="store_sales_updated_at",
    links=(
        ForeignKey("store_sales_store_id", STORE, "store_id"),
        ForeignKey("store_sales_product_id", PRODUCT, "product_id"),
    ),
)

ECOMMERCE_TABLES = (CUSTOMER, ADDRESS, ORDER, ORDER_LINE)
INVENTORY_TABLES = (PRODUCT, SUPPLIER, INVENTORY)
INSTORE_TABLES = (STORE, STORE_LOCATION, POS_LINE)

SYSTEMS = {
    "ecommerce": ECOMMERCE_TABLES,
    "inventory": INVENTORY_TABLES,
    "instore": INSTORE_TABLES,
}
SOURCE_TABLES = (*ECOMMERCE_TABLES, *INVENTORY_TABLES, *INSTORE_TABLES)

# Raw CSV records and topic messages. record_id is unique and increases in arrival order.
LANDING_FEED = Table(
    "landing_feed",
    columns(
        record_id=LONG,
        source_system=TEXT,
        entity=TEXT,
        file_name=TEXT,
        received_at=TIMESTAMP,
        payload=TEXT,
        batch_id=LONG,
    ),
)
