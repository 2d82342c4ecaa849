"""Data quality checks for customer load inputs: accounts, addresses and the prior dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, max_by, struct

from starloom.functions.addresses import parse_postal_address, get_postal_address_error
from starloom.functions.text import referral_label
from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.star import OPEN_END_DATE, PRIOR_CUSTOMER_DIM
from starloom.model.tables import LONG, TEXT, TIMESTAMP, StoredTable, columns
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.plans.customer_rules import (
    ADDRESS_COLUMNS,
    get_address_versions,
    with_customer_arrival,
)
from starloom.quality.rules import find_violations
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse, open_source

MALFORMED_ADDRESSES = StoredTable(
    "quarantined_addresses",
    columns(
        customer_address_id=LONG,
        batch_id=LONG,
        customer_address_updated_at=TIMESTAMP,
        customer_id=LONG,
        customer_address=TEXT,
        reason=TEXT,
    ),
    key=("customer_address_id", "batch_id", "customer_address_updated_at"),
)


def parse_current_addresses(source: Source) -> DataFrame:
    """Parse each current address into its five fields, or report its parse error."""
    address = col("customer_address")
    return (
        source.current(ADDRESS)
        .withColumns(
            {
                "fields": parse_postal_address(address),
                "defect": get_postal_address_error(address),
            }
        )
        .select("customer_address_id", "customer_id", "fields.*", "defect")
    )


def summarize_referral_codes(source: Source) -> DataFrame:
    """Return each distinct raw referral code with its label, row count and first batch ID."""
    return (
        source.read(CUSTOMER)
        .groupBy(col("customer_referral_type").alias("referral_code"))
        .agg(
            referral_label("customer_referral_type").alias("referral_type"),
            count("*").alias("row_count"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )


def find_malformed_addresses(source: Source) -> DataFrame:
    """Return distinct address rows that are not in the three-line format, with the reason."""
    return (
        source.read(ADDRESS)
        .withColumn("reason", get_postal_address_error(col("customer_address")))
        .where("reason IS NOT NULL")
        .select(*MALFORMED_ADDRESSES.schema.names)
        .distinct()
    )


def find_orphan_addresses(source: Source, dimension: DataFrame) -> DataFrame:
    """Count addresses per batch for each customer who would not yet exist in ``dimension``."""
    address_counts = (
        source.read(ADDRESS)
        .where("customer_id IS NOT NULL")
        .groupBy("batch_id", "customer_id")
        .agg(count_distinct("customer_address_id").alias("address_count"))
    )
    flagged = with_customer_arrival(address_counts, source.read(CUSTOMER), dimension)
    return flagged.where("NOT has_customer").drop("has_customer")


def find_conflicting_rows(source: Source) -> DataFrame:
    """Find multiple rows for a customer's account or address type within a batch.

    Each result also identifies the row that deduplication keeps.
    """
    accounts = source.read(CUSTOMER).selectExpr(
        "batch_id",
        "customer_id",
        "'customer' AS slot",
        "customer_updated_at AS updated_at",
    )
    addresses = get_address_versions(source.read(ADDRESS)).withColumnRenamed(
        "role", "slot"
    )
    dedup_key = ["batch_id", "customer_id", "slot"]
    versions = (
        union_all([accounts, addresses])
        .groupBy(*dedup_key, "updated_at", "address_id")
        .count()
    )
    return (
        versions.groupBy(*dedup_key)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.max("updated_at").alias("winner_updated_at"),
            max_by("address_id", struct("updated_at", "address_id")).alias(
                "winner_address_id"
            ),
        )
        .where("row_count > 1")
    )


def find_dimension_violations(dimension: DataFrame) -> DataFrame:
    """Validate a customer dimension, returning one row per dimension row and violated rule."""
    is_deactivated = col("deactivation_date") != OPEN_END_DATE
    rules = {
        "not_current": ~col("is_current_row")
        | (col("expiration_date") != OPEN_END_DATE),
        "active_but_deactivated": col("is_active") & is_deactivated,
        "dates_out_of_order": ~expr(
            "activation_date BETWEEN start_date AND deactivation_date"
        ),
        "null_address": expr(
            " OR ".join(f"{name} IS NULL" for name in ADDRESS_COLUMNS)
        ),
    }
    key_columns = ("surrogate_key", "customer_key")
    violations = [find_violations(dimension, key_columns, rules)]
    for key in key_columns:
        duplicate_keys = dimension.groupBy(key).count().where("count > 1")
        duplicate_rows = lookup(
            dimension.select(*key_columns), duplicate_keys, key, "left_semi"
        )
        violations.append(
            duplicate_rows.withColumn("rule_name", lit(f"repeated_{key}"))
        )
    return union_all(violations)


def parse_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each current address into the name, street, city, state and zip used by the load."""
    return parse_current_addresses(open_source(spark, data_dir))


def decode_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the referral codes in use and their labels, to help detect new codes."""
    return summarize_referral_codes(open_source(spark, data_dir))


def dq_dimension_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations in the prior customer dimension for review before it is imported."""
    return find_dimension_violations(
        ParquetSource(spark, data_dir).read(PRIOR_CUSTOMER_DIM)
    )


def dq_bad_address(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return customer addresses that are not in the three-line format."""
    quarantine = Warehouse(spark, warehouse_dir).table(MALFORMED_ADDRESSES)
    quarantine.replace(find_malformed_addresses(open_source(spark, data_dir)))
    return quarantine.read()


def dq_address_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses whose customer is not in the prior dimension and arrives late or never."""
    source = ParquetSource(spark, data_dir)
    return find_orphan_addresses(source, source.read(PRIOR_CUSTOMER_DIM))


def dq_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate or conflicting customer and address rows within a batch."""
    return find_conflicting_rows(open_source(spark, data_dir))
