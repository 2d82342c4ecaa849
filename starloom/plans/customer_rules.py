"""Business rules for the customer dimension, implemented as DataFrame transformations.

Null in a source row means "not supplied" and never overwrites a stored value. Every step first
reduces the change logs to one row per customer and batch, which avoids skew downstream.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    last,
    when,
)

from starloom.functions.addresses import (
    ADDRESS_FIELDS,
    parse_postal_address,
    get_postal_address_error,
)
from starloom.functions.dates import day_of
from starloom.functions.text import referral_label
from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.star import (
    CUSTOMER_DIM,
    FIRST_EFFECTIVE_DATE,
    NOT_AVAILABLE,
    OPEN_END_DATE,
)
from starloom.operators.changelog import (
    BASELINE_BATCH_ID,
    to_baseline_changes,
    get_latest_per_batch,
    get_first_batch_per_key,
    coalesce_changes,
    coalesce_changes_per_batch,
)
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup, shuffle_if_large_files

CUSTOMER_TABLES = (CUSTOMER, ADDRESS)

# Dimension columns copied unchanged from the source column "customer_<name>".
COPIED_COLUMNS = (
    "name",
    "user_id",
    "password",
    "email",
    "sex",
    "date_of_birth",
    "loyalty_number",
    "credit_card_number",
    "is_preferred",
    "is_active",
)

# Maps each address column prefix in the dimension to its source address type code.
ADDRESS_TYPES = {"billing": "B", "shipping": "S"}
ADDRESS_COLUMNS = tuple(
    f"{role}_{field}" for role in ADDRESS_TYPES for field in ADDRESS_FIELDS
)

# Default values for a new customer's columns when the batch does not supply them.
INSERT_DEFAULTS = {
    "effective_date": FIRST_EFFECTIVE_DATE,
    "expiration_date": OPEN_END_DATE,
    "is_current_row": True,
    "age_cohort": NOT_AVAILABLE,
    **dict.fromkeys(ADDRESS_COLUMNS, NOT_AVAILABLE),
}


def get_referenced_customers(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return customer_key and batch_id for each row in either change log that has a customer id."""
    references = union_all(
        df.select("customer_id", "batch_id") for df in (customers, addresses)
    )
    return references.where("customer_id IS NOT NULL").withColumnRenamed(
        "customer_id", "customer_key"
    )


def get_account_changes(customers: DataFrame) -> DataFrame:
    """Return the latest account row per customer and batch, using the dimension's column names."""
    return get_latest_per_batch(customers, CUSTOMER).select(
        col("customer_id").alias("customer_key"),
        "batch_id",
        *[expr(f"customer_{name} AS {name}") for name in COPIED_COLUMNS],
        referral_label("customer_referral_type").alias("referral_type"),
        day_of("customer_inserted_at").alias("account_inserted_on"),
        day_of("customer_updated_at").alias("account_updated_on"),
    )


def get_address_changes(addresses: DataFrame) -> DataFrame:
    """Return one row per customer and batch with the latest billing and shipping address fields.

    Timestamp ties are broken by the highest address id. If the latest address is malformed, its
    fields are null; there is no fallback to an older address.
    """
    version = expr(
        "struct(customer_address_updated_at AS updated_at, customer_address_id AS id,"
        " customer_address AS text)"
    )
    latest_per_role = [
        F.max(when(col("customer_address_type") == address_type, version)).alias(role)
        for role, address_type in ADDRESS_TYPES.items()
    ]
    grouped = addresses.where("customer_id IS NOT NULL").groupBy(
        "customer_id", "batch_id"
    )
    parsed = grouped.agg(*latest_per_role).withColumns(
        {
            f"{role}_fields": parse_postal_address(col(f"{role}.text"))
            for role in ADDRESS_TYPES
        }
    )
    valid_update_times = [
        when(isnotnull(f"{role}_fields"), col(f"{role}.updated_at"))
        for role in ADDRESS_TYPES
    ]
    return parsed.select(
        col("customer_id").alias("customer_key"),
        "batch_id",
        *[
            expr(f"{role}_fields.{field} AS {role}_{field}")
            for role in ADDRESS_TYPES
            for field in ADDRESS_FIELDS
        ],
        greatest(*valid_update_times).cast("date").alias("address_updated_on"),
    )


def get_address_versions(addresses: DataFrame) -> DataFrame:
    """Return the billing and shipping rows that have a customer id, without the address text."""
    address_type = col("customer_address_type")
    roles = [
        when(address_type == type_code, role)
        for role, type_code in ADDRESS_TYPES.items()
    ]
    return addresses.where(
        isnotnull("customer_id") & address_type.isin(*ADDRESS_TYPES.values())
    ).select(
        "batch_id",
        "customer_id",
        coalesce(*roles).alias("role"),
        col("customer_address_id").alias("address_id"),
        col("customer_address_updated_at").alias("updated_at"),
    )


def get_customer_changes(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one partial dimension row per customer and batch, with nulls for unsupplied values."""
    return (
        get_account_changes(customers)
        .join(get_address_changes(addresses), ["customer_key", "batch_id"], "full")
        .withColumn(
            "last_update_date", greatest("account_updated_on", "address_updated_on")
        )
        .drop("address_updated_on")
    )


def apply_changes_per_batch(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each customer's dimension row as of every ``batch_id`` that references the customer.

    A new customer is inserted by their first account row, which is flagged ``is_insert`` and has
    no surrogate key yet. Addresses from batches before the insert are dropped. An imported
    dimension may have several rows per customer; each is updated independently.
    """
    row_key = ["customer_key", "surrogate_key"]
    changes = changes.join(
        shuffle_if_large_files(existing.select(*row_key)), "customer_key", "left"
    )
    is_baseline = col("batch_id") == BASELINE_BATCH_ID
    has_account = is_baseline | isnotnull("account_updated_on")
    preceding_window = (
        Window.partitionBy(*row_key)
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = union_all([to_baseline_changes(existing), changes]).withColumns(
        {
            "was_known": count_if(has_account).over(preceding_window) > 0,
            "was_active": last("is_active", ignorenulls=True).over(preceding_window),
        }
    )
    applicable_changes = (
        timeline.where(has_account | col("was_known"))
        .withColumn("is_insert", ~(is_baseline | col("was_known")))
        .withColumns({**_insert_values(), **_activation_dates()})
        .select(*CUSTOMER_DIM.schema.names, "batch_id", "is_insert")
    )
    return coalesce_changes_per_batch(applicable_changes, *row_key).where(~is_baseline)


def get_customer_attributes(customers: DataFrame) -> DataFrame:
    """Return the dimension's account columns after all batches, without writing the dimension."""
    return coalesce_changes(get_account_changes(customers), "customer_key")


def with_customer_arrival(
    df: DataFrame, customers: DataFrame, existing: DataFrame
) -> DataFrame:
    """Flag whether the customer each row references would exist as of that row's batch.

    Adds ``customer_batch_id``, the first batch in which the customer exists, and ``has_customer``.
    """
    existing_ids = to_baseline_changes(
        existing.select(col("customer_key").alias("customer_id"))
    )
    known_ids = existing_ids.unionByName(customers.select("customer_id", "batch_id"))
    first_batches = shuffle_if_large_files(
        get_first_batch_per_key(known_ids, "customer_id", "customer_batch_id")
    )
    has_customer = (col("customer_batch_id") <= col("batch_id")).eqNullSafe(True)
    return lookup(df, first_batches, "customer_id").withColumn(
        "has_customer", has_customer
    )


def rejected_addresses(
    addresses: DataFrame, customers: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return distinct address rows that are malformed or have no customer yet, with a ``reason``."""
    reason = coalesce("defect", when(~col("has_customer"), "no_customer"))
    validated = addresses.withColumn(
        "defect", get_postal_address_error(col("customer_address"))
    )
    return (
        with_customer_arrival(validated, customers, existing)
        .select(*addresses.columns, reason.alias("reason"))
        .where("reason IS NOT NULL")
        .distinct()
    )


def _insert_values() -> dict[str, Column]:
    is_insert = col("is_insert")
    defaults = {**INSERT_DEFAULTS, "start_date": col("account_inserted_on")}
    return {
        name: coalesce(name, when(is_insert, value)) for name, value in defaults.items()
    }


def _activation_dates() -> dict[str, Column]:
    """Derive activation and deactivation dates, ignoring ``is_active`` changes to or from null."""
    is_insert = col("is_insert")
    changed_on = col("account_updated_on")
    activated = col("is_active") & ~col("was_active")
    deactivated = ~col("is_active") & col("was_active")
    return {
        "activation_date": when(is_insert, col("account_inserted_on"))
        .when(activated, changed_on)
        .otherwise(col("activation_date")),
        "deactivation_date": when(is_insert | activated, OPEN_END_DATE)
        .when(deactivated, changed_on)
        .otherwise(col("deactivation_date")),
    }
