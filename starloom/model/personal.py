"""PII column definitions and the columns that identify each row's data subject."""

from starloom.model.operational import ADDRESS, CUSTOMER, INVENTORY, ORDER, POS_LINE
from starloom.model.tables import LONG, TEXT, TIMESTAMP, Table, columns

# A column in a customer's record is PII if its name is one of these, with or without a prefix.
PII_FIELDS = (
    "name",
    "user_id",
    "password",
    "email",
    "sex",
    "date_of_birth",
    "credit_card_number",
    "cc_number",
    "special_instructions",
    "address",
    "street_number",
    "city",
    "state",
    "zip",
)

# Maps each source table containing PII to the column that identifies the data subject. POS lines
# are attributed to the loyalty card holder.
OWNER_COLUMNS = {
    CUSTOMER: "customer_id",
    ADDRESS: "customer_id",
    ORDER: "customer_id",
    INVENTORY: "inventory_ship_customer_id",
    POS_LINE: "store_sales_loyalty_number",
}

ERASURE_REQUESTS = Table(
    "erasure_request",
    columns(
        request_id=LONG, customer_id=LONG, request_channel=TEXT, requested_at=TIMESTAMP
    ),
)


def get_pii_columns(table: Table) -> list[str]:
    """Return the PII column names of a table, assuming its rows belong to customers."""
    suffixes = tuple(f"_{field}" for field in PII_FIELDS)
    return [name for name in table.schema.names if f"_{name}".endswith(suffixes)]
