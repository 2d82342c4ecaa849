"""Validation of values against declared column constraints, and column profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, when
from pyspark.sql.types import StructField

from starloom.functions.numbers import total
from starloom.functions.text import trim_whitespace
from starloom.model.operational import SOURCE_TABLES
from starloom.model.tables import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    SourceTable,
)
from starloom.operators.frames import union_all
from starloom.sources.base import Source
from starloom.storage.warehouse import open_source

# Values are unpivoted into typed columns (slots), which is lossless and cheaper than using strings.
_SLOT_TYPES = {"text": TEXT, "whole": LONG, "fraction": DOUBLE, "moment": TIMESTAMP}
_SLOT_BY_TYPE = {
    TEXT: "text",
    LONG: "whole",
    BOOLEAN: "whole",
    DOUBLE: "fraction",
    DATE: "moment",
    TIMESTAMP: "moment",
}


def find_length_violations(
    source: Source, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Return one row per distinct source row and text column that exceeds its character limit."""
    lengths_df = union_all(
        _unpivot_text_lengths(source.read(table), table) for table in tables
    )
    return lengths_df.where("actual_length > max_length").distinct()


def profile_tables(
    source: Source, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Compute max length and row, null, distinct and blank counts per table, batch and column.

    Distinct counts are exact and each table is scanned once. Values are partially aggregated before
    the shuffle, and a column's distinct values are distributed across all tasks.
    """
    group_keys = ["source_table", "batch_id", "column_name", "is_text"]
    cells_df = union_all(_unpivot_cells(source.read(table), table) for table in tables)
    value_counts_df = cells_df.groupBy(*group_keys, *_SLOT_TYPES).agg(
        count("*").alias("rows")
    )
    is_null = expr(" AND ".join(f"{slot} IS NULL" for slot in _SLOT_TYPES))
    return (
        value_counts_df.groupBy(*group_keys)
        .agg(
            total("rows").alias("row_count"),
            total("rows", is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(col("is_text"), total("rows", trim_whitespace("text") == "")).alias(
                "blank_count"
            ),
            F.max(length("text")).alias("max_length"),
        )
        .drop("is_text")
    )


def dq_overlong_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text values over their declared length, which a target database would reject."""
    return find_length_violations(open_source(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column per batch, to detect feeds that start sending blanks."""
    return profile_tables(open_source(spark, data_dir))


def _unpivot_text_lengths(df: DataFrame, table: SourceTable) -> DataFrame:
    limits = table.max_lengths
    stack_args = ", ".join(
        f"'{name}', {limit}, length({name})" for name, limit in limits.items()
    )
    # Prefilter on byte length, which is cheap to get and an upper bound on character length.
    may_be_too_long = " OR ".join(
        f"octet_length({name}) > {limit}" for name, limit in limits.items()
    )
    return df.where(may_be_too_long).selectExpr(
        f"'{table.name}' AS source_table",
        f"{table.key} AS row_id",
        "batch_id",
        f"{table.updated_at} AS updated_at",
        f"stack({len(limits)}, {stack_args}) AS (column_name, max_length, actual_length)",
    )


def _unpivot_cells(df: DataFrame, table: SourceTable) -> DataFrame:
    cell_exprs = [_cell_sql(field) for field in table.payload_fields]
    output_columns = ", ".join(["column_name", "is_text", *_SLOT_TYPES])
    return df.selectExpr(
        f"'{table.name}' AS source_table",
        "batch_id",
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS ({output_columns})",
    )


def _cell_sql(field: StructField) -> str:
    target_slot = _SLOT_BY_TYPE[field.dataType]
    slot_exprs = [
        f"CAST({field.name if slot == target_slot else 'NULL'} AS {data_type.simpleString()})"
        for slot, data_type in _SLOT_TYPES.items()
    ]
    return ", ".join([f"'{field.name}'", str(field.dataType == TEXT), *slot_exprs])
