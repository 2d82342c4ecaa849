"""Referential integrity checks for declared foreign keys and parent-child relationships."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    stack,
    when,
)

from starloom.model.operational import SOURCE_TABLES
from starloom.model.tables import ForeignKey, SourceTable
from starloom.operators.changelog import flag_new_keys
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.sources.base import Source
from starloom.storage.warehouse import open_source

FOREIGN_KEY_TABLES = tuple(table for table in SOURCE_TABLES if table.links)
CHILD_TABLES = tuple(table for table in SOURCE_TABLES if table.parent)

_PARENT_JOIN_KEY = ["child_table", "parent_id"]
_REFERENCE_JOIN_KEY = ["target", "value"]


def find_foreign_key_violations(
    source: Source, tables: Sequence[SourceTable] = FOREIGN_KEY_TABLES
) -> DataFrame:
    """Return one row per current row and foreign key with no match in the referenced table.

    All foreign keys are checked in a single join that excludes nulls and reads each target once.
    """
    targets = {
        _qualified_target_column(fk): fk for table in tables for fk in table.links
    }
    target_keys = union_all(
        source.read(fk.target)
        .select(lit(name), fk.target_column)
        .toDF(*_REFERENCE_JOIN_KEY)
        for name, fk in targets.items()
    )
    references = union_all(
        _unpivot_foreign_keys(source.current(table), table) for table in tables
    )
    return (
        lookup(
            references,
            target_keys.distinct().withColumn("is_found", lit(True)),
            _REFERENCE_JOIN_KEY,
        )
        .where("is_found IS NULL")
        .selectExpr(
            "source_table",
            "row_id",
            "column_name",
            "batch_id",
            "value AS missing_value",
        )
    )


def find_orphans(
    source: Source, tables: Sequence[SourceTable] = CHILD_TABLES
) -> DataFrame:
    """Return current child rows with a null parent key, or a missing or late-arriving parent."""
    children = union_all(
        _select_child_keys(source.current(table), table) for table in tables
    )
    parent_first_batches = (
        _read_parent_keys(source, tables)
        .groupBy(*_PARENT_JOIN_KEY)
        .agg(F.min("batch_id").alias("parent_batch_id"))
    )
    reason = (
        when(isnull("parent_id"), "null_parent")
        .when(isnull("parent_batch_id"), "missing_parent")
        .when(col("parent_batch_id") > col("batch_id"), "late_parent")
    )
    flagged = lookup(children, parent_first_batches, _PARENT_JOIN_KEY).withColumn(
        "problem", reason
    )
    return flagged.where("problem IS NOT NULL")


def count_children(
    source: Source, tables: Sequence[SourceTable] = CHILD_TABLES
) -> DataFrame:
    """Return per-batch and cumulative distinct child counts for each batch a parent appears in."""
    children = union_all(
        _select_child_keys(source.read(table), table) for table in tables
    )
    flagged = flag_new_keys(
        children.where("parent_id IS NOT NULL"), [*_PARENT_JOIN_KEY, "child_id"]
    )
    batch_counts = (
        union_all([flagged, _read_parent_keys(source, tables)])
        .groupBy(*_PARENT_JOIN_KEY, "batch_id")
        .agg(
            count("child_id").alias("batch_children"),
            count_if("is_new").alias("new_children"),
            bool_or(isnull("child_id")).alias("has_parent_row"),
        )
    )
    running_total = F.sum("new_children").over(
        Window.partitionBy(*_PARENT_JOIN_KEY).orderBy("batch_id")
    )
    child_counts = batch_counts.withColumn("children_so_far", running_total).where(
        "has_parent_row"
    )
    return child_counts.drop("new_children", "has_parent_row")


def dq_xref_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys with no matching row in the referenced table."""
    return find_foreign_key_violations(open_source(spark, data_dir))


def dq_parent_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses, order lines and store locations whose parent is missing or late."""
    return find_orphans(open_source(spark, data_dir))


def children_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses per customer, lines per order and locations per store for each batch."""
    return count_children(open_source(spark, data_dir))


def _qualified_target_column(fk: ForeignKey) -> str:
    return f"{fk.target.name}.{fk.target_column}"


def _unpivot_foreign_keys(df: DataFrame, table: SourceTable) -> DataFrame:
    """Unpivot the table's foreign key columns into one row per non-null value."""
    stack_args = [
        arg
        for fk in table.links
        for arg in (lit(fk.column), lit(_qualified_target_column(fk)), col(fk.column))
    ]
    return df.select(
        lit(table.name).alias("source_table"),
        col(table.key).alias("row_id"),
        "batch_id",
        stack(lit(len(table.links)), *stack_args).alias(
            "column_name", *_REFERENCE_JOIN_KEY
        ),
    ).where("value IS NOT NULL")


def _select_child_keys(df: DataFrame, table: SourceTable) -> DataFrame:
    return df.select(
        lit(table.name).alias("child_table"),
        col(table.key).alias("child_id"),
        col(table.parent.column).alias("parent_id"),
        "batch_id",
    )


def _read_parent_keys(source: Source, child_tables: Sequence[SourceTable]) -> DataFrame:
    return union_all(
        source.read(table.parent.target).select(
            lit(table.name).alias("child_table"),
            col(table.parent.target_column).alias("parent_id"),
            "batch_id",
        )
        for table in child_tables
    )
