"""Data quality checks for primary keys and out-of-order row versions.

Rows with the same key, batch and update time are exact duplicates, so only those columns are read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from starloom.functions.id_sets import bitmap_bit_mask, bitmap_word_index
from starloom.functions.numbers import total
from starloom.model.operational import SOURCE_TABLES
from starloom.model.tables import TEXT, SourceTable, columns
from starloom.operators.frames import literal_frame, union_all
from starloom.operators.grouping import aggregate_small_groups
from starloom.sources.base import Source
from starloom.storage.warehouse import open_source


def find_duplicate_keys(
    source: Source, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Return keys duplicated within a batch, classified as exact copies, versions or both."""
    duplicate_type = (
        when(col("version_count") == 1, "copies")
        .when(col("version_count") == col("row_count"), "versions")
        .otherwise("both")
    )
    counts = aggregate_small_groups(
        source.row_versions(tables),
        ["source_table", "batch_id", "row_id"],
        count("*").alias("row_count"),
        count_distinct("updated_at").alias("version_count"),
    )
    return counts.where("row_count > 1").withColumn("kind", duplicate_type)


def find_stale_overwrites(
    source: Source, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Return keys whose current row is older than a row from an earlier batch."""
    newest_then_earliest_batch = struct("updated_at", -col("batch_id"))
    return (
        source.row_versions(tables)
        .groupBy("source_table", "row_id")
        .agg(
            F.max("batch_id").alias("current_batch_id"),
            max_by("updated_at", struct("batch_id", "updated_at")).alias(
                "current_updated_at"
            ),
            max_by("batch_id", newest_then_earliest_batch).alias("newest_batch_id"),
            F.max("updated_at").alias("newest_updated_at"),
        )
        .where("current_updated_at < newest_updated_at")
    )


def get_high_water_marks(
    source: Source, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Return each table's row and key counts, max and next key, last batch and last update time."""
    table_names = [{"source_table": table.name} for table in tables]
    # One null-key row per table keeps empty tables in the result without affecting the counts.
    placeholders = literal_frame(source.spark, table_names, columns(source_table=TEXT))
    return (
        union_all([source.row_versions(tables), placeholders])
        .groupBy("source_table", bitmap_word_index("row_id"))
        .agg(
            count("row_id").alias("rows"),
            bit_or(bitmap_bit_mask("row_id")).alias("bits"),
            *[F.max(name).alias(name) for name in ("row_id", "batch_id", "updated_at")],
        )
        .groupBy("source_table")
        .agg(
            total("rows").alias("row_count"),
            total(bit_count("bits")).alias("id_count"),
            F.max("row_id").alias("max_id"),
            coalesce(F.max("row_id") + 1, lit(1)).alias("next_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )


def late_rows(
    source: Source, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Count rows per table and batch updated at or before the watermark of earlier batches."""
    batch_key = ["source_table", "batch_id"]
    preceding_window = (
        Window.partitionBy("source_table")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = source.row_versions(tables)
    watermarks = (
        versions.groupBy(*batch_key)
        .agg(F.max("updated_at").alias("mark"))
        .select(*batch_key, F.max("mark").over(preceding_window).alias("previous_mark"))
    )
    # The watermarks are small enough to broadcast: one row per table and batch.
    return (
        versions.join(broadcast(watermarks), batch_key)
        .groupBy(*batch_key, "previous_mark")
        .agg(
            count("*").alias("row_count"),
            count_if(col("updated_at") <= col("previous_mark")).alias("late_rows"),
            F.min("updated_at").alias("oldest_updated_at"),
        )
    )


def dq_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows per batch that a timestamp-based incremental extract would miss."""
    return late_rows(open_source(spark, data_dir))


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary keys that are duplicated within a batch of any source table."""
    return find_duplicate_keys(open_source(spark, data_dir))


def dq_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys whose newer values were overwritten by an older, late-arriving version."""
    return find_stale_overwrites(open_source(spark, data_dir))


def source_key_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, next available key and high-water marks of each source table."""
    return get_high_water_marks(open_source(spark, data_dir))
