"""Audits of customer dimension loads: input volumes, changes and loaded values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    size,
    struct,
    when,
)

from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.star import CUSTOMER_DIM, PRIOR_CUSTOMER_DIM
from starloom.operators.frames import union_all
from starloom.plans.customer_preview import LoadPreview
from starloom.plans.customer_rules import (
    ADDRESS_TYPES,
    get_account_changes,
    get_address_versions,
    get_customer_attributes,
)
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import open_source

EMAIL_PATTERNS = ("%_UPD", "%_@_%._%", "%+%@%", "%.example", "% %")


def compute_load_metrics(source: Source) -> DataFrame:
    """Count rows, keys, inserts and rejections per batch for a load into an empty dimension."""
    source_rows = union_all(
        source.read(table).select(
            "batch_id", "customer_id", lit(table is CUSTOMER).alias("is_account")
        )
        for table in (CUSTOMER, ADDRESS)
    )
    key_counts = source_rows.groupBy("batch_id", "customer_id").agg(
        count_if("is_account").alias("accounts"),
        count_if(~col("is_account")).alias("addresses"),
    )
    account_batch = when(col("accounts") > 0, col("batch_id"))
    batch_metrics = (
        key_counts.withColumn(
            "inserted_in", F.min(account_batch).over(Window.partitionBy("customer_id"))
        )
        .groupBy("batch_id")
        .agg(
            F.sum("accounts").alias("customer_rows"),
            F.sum("addresses").alias("address_rows"),
            count("customer_id").alias("unique_keys"),
            count_if(col("inserted_in") < col("batch_id")).alias("updated_keys"),
            count_if(col("inserted_in") == col("batch_id")).alias("inserted_rows"),
        )
    )
    # The running total uses an unpartitioned window, which is safe with only one row per batch.
    return batch_metrics.selectExpr(
        "batch_id",
        "customer_rows",
        "address_rows",
        "unique_keys",
        "updated_keys",
        "unique_keys - updated_keys AS new_keys",
        "inserted_rows",
        "unique_keys - updated_keys - inserted_rows AS rejected_keys",
        "sum(inserted_rows) OVER (ORDER BY batch_id) AS total_rows",
    )


def diff_dimensions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label customers in ``after`` as inserted, updated or unchanged, listing changed columns."""
    column_names = sorted(CUSTOMER_DIM.schema.names)
    diff_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in column_names
    )
    is_inserted = isnull("old.surrogate_key")
    changed = when(is_inserted, array()).otherwise(
        expr(f"array_compact(array({diff_sql}))")
    )
    join_condition = col("old.customer_key") == col("new.customer_key")
    joined = (
        after.alias("new")
        .join(before.alias("old"), join_condition, "left")
        .withColumn("changed", changed)
    )
    status = when(is_inserted, "inserted").when(size("changed") > 0, "updated")
    return joined.select(
        "new.customer_key",
        "new.surrogate_key",
        status.otherwise("unchanged").alias("status"),
        array_join("changed", ",").alias("changed_columns"),
        size("changed").alias("changed_count"),
    )


def find_activity_flag_changes(source: Source) -> DataFrame:
    """Return one row per customer and batch in which ``is_active`` changed, ignoring nulls."""
    customer_window = Window.partitionBy("customer_key").orderBy("batch_id")
    transitions = (
        get_account_changes(source.read(CUSTOMER))
        .where("is_active IS NOT NULL")
        .withColumn("was_active", lag("is_active").over(customer_window))
        .where("is_active <> was_active")
    )
    previous_date = lag("account_updated_on").over(customer_window)
    return transitions.select(
        col("customer_key").alias("customer_id"),
        "batch_id",
        when(col("is_active"), "activated")
        .otherwise("deactivated")
        .alias("change_type"),
        col("account_updated_on").alias("change_date"),
        datediff("account_updated_on", previous_date).alias("days_since_previous"),
    )


def summarize_address_updates(source: Source) -> DataFrame:
    """Return each customer's billing and shipping address update counts and last update times."""
    aggs = []
    for address_type in ADDRESS_TYPES:
        updated_at = when(col("role") == address_type, col("updated_at"))
        aggs += [
            greatest(count(updated_at) - 1, lit(0)).alias(
                f"{address_type}_number_of_updates"
            ),
            F.max(updated_at).alias(f"{address_type}_last_update"),
        ]
    versions = get_address_versions(source.read(ADDRESS)).drop("batch_id").distinct()
    return versions.groupBy("customer_id").agg(*aggs)


def count_email_patterns(customers: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Count matching, non-matching and null emails for each LIKE pattern in a single scan."""
    email = col("email")
    counts = []
    for pattern in dict.fromkeys(patterns):
        # Spark's LIKE treats backslash as an escape character, so double it to match literally.
        matches = email.like(pattern.replace("\\", "\\\\"))
        counts.append(
            struct(
                lit(pattern).alias("pattern"),
                count_if(matches).alias("matching"),
                count_if(~matches).alias("not_matching"),
                count_if(email.isNull()).alias("missing"),
            )
        )
    return customers.agg(array(*counts).alias("counts")).select(inline("counts"))


def batch_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-batch load metrics for the customer dimension, using only the source rows."""
    return compute_load_metrics(open_source(spark, data_dir))


def customer_dim_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prior dimension, column by column, with the result of applying all batches."""
    source = ParquetSource(spark, data_dir)
    before = source.read(PRIOR_CUSTOMER_DIM)
    return diff_dimensions(before, LoadPreview(source, before).result())


def activation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all customer activations and deactivations; the dimension keeps only the latest."""
    return find_activity_flag_changes(open_source(spark, data_dir))


def address_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's billing and shipping address update counts and last update times."""
    return summarize_address_updates(open_source(spark, data_dir))


def email_pattern_counts(
    spark: SparkSession, data_dir: str, *, patterns: Sequence[str] = EMAIL_PATTERNS
) -> DataFrame:
    """Count the customer dimension's emails that match each LIKE pattern."""
    customers = get_customer_attributes(open_source(spark, data_dir).read(CUSTOMER))
    return count_email_patterns(customers, patterns)
