"""Star schema definitions: four dimensions and one sales fact table."""

from datetime import date

from starloom.model.tables import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    StoredTable,
    Table,
    columns,
    merge_schemas,
)

# Placeholders for missing text values and for fact keys that reference an unknown member.
NOT_AVAILABLE = "N/A"
UNKNOWN_KEY = 0

# Effective date range for dimension rows that do not track history (SCD Type 1).
FIRST_EFFECTIVE_DATE = date(2020, 10, 10)
OPEN_END_DATE = date(2099, 12, 31)

CUSTOMER_DIM = StoredTable(
    "customer_dim",
    columns(
        surrogate_key=LONG,
        effective_date=DATE,
        expiration_date=DATE,
        is_current_row=BOOLEAN,
        customer_key=LONG,
        name=TEXT,
        user_id=TEXT,
        password=TEXT,
        email=TEXT,
        referral_type=TEXT,
        sex=TEXT,
        date_of_birth=DATE,
        age_cohort=TEXT,
        loyalty_number=LONG,
        credit_card_number=TEXT,
        is_preferred=BOOLEAN,
        is_active=BOOLEAN,
        activation_date=DATE,
        deactivation_date=DATE,
        start_date=DATE,
        last_update_date=DATE,
        billing_name=TEXT,
        billing_street_number=TEXT,
        billing_city=TEXT,
        billing_state=TEXT,
        billing_zip=TEXT,
        shipping_name=TEXT,
        shipping_street_number=TEXT,
        shipping_city=TEXT,
        shipping_state=TEXT,
        shipping_zip=TEXT,
    ),
    key=("customer_key",),
    rising=("customer_key",),
)

# Customer dimension migrated from a legacy warehouse, with no batches applied.
PRIOR_CUSTOMER_DIM = Table("customer_dim_prior", CUSTOMER_DIM.schema)

CUSTOMER_HISTORY = StoredTable(
    "customer_history",
    merge_schemas([CUSTOMER_DIM.schema, columns(version=INT, batch_id=LONG)]),
    key=("customer_key", "version"),
)

PRODUCT_DIM = StoredTable(
    "product_dim",
    columns(
        surrogate_key=LONG,
        product_id=LONG,
        name=TEXT,
        description=TEXT,
        category=TEXT,
        brand=TEXT,
        unit_cost=DOUBLE,
        introduced_date=DATE,
        discontinued=BOOLEAN,
        no_longer_offered=BOOLEAN,
        preferred_supplier_id=LONG,
        supplier_name=TEXT,
        last_update_date=DATE,
    ),
    key=("product_id",),
)

STORE_DIM = StoredTable(
    "store_dim",
    columns(
        surrogate_key=LONG,
        store_id=LONG,
        name=TEXT,
        manager_name=TEXT,
        number_of_employees=LONG,
        opened_date=DATE,
        closed_date=DATE,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
        sq_footage=DOUBLE,
    ),
    key=("store_id",),
)

DATE_DIM = StoredTable(
    "date_dim",
    columns(
        date_key=INT,
        calendar_date=DATE,
        calendar_year=INT,
        calendar_quarter=INT,
        calendar_month=INT,
        day_of_month=INT,
        day_of_week=INT,
        is_weekend=BOOLEAN,
        week_start=DATE,
        iso_year=INT,
        iso_week=INT,
    ),
    key=("date_key",),
)

SALES_FACT = StoredTable(
    "sales_fact",
    columns(
        channel=TEXT,
        sale_id=LONG,
        order_id=LONG,
        date_key=INT,
        customer_sk=LONG,
        product_sk=LONG,
        store_sk=LONG,
        is_return=BOOLEAN,
        quantity=LONG,
        list_cents=LONG,
        amount_cents=LONG,
    ),
    key=("channel", "sale_id"),
)
