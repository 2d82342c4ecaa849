"""Change log operators for deduplicating records and computing each key's state per batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, desc, explode, expr, lit

from starloom.model.tables import SourceTable

# Sentinel batch id for stored rows that predate all batches being processed.
BASELINE_BATCH_ID = -(2**63)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1 in ``rank_col``.

    Spark plans this as a partial ``WindowGroupLimit``: each task keeps only its local top rows per
    group before the shuffle, so a skewed group is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {int(limit)}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row, filtering before the shuffle like :func:`top_n_per_group`."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def get_current_rows(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return the current row for each key: the latest update in its highest batch."""
    return first_per_group(
        changes, [table.key], [desc("batch_id"), desc(table.updated_at)]
    )


def get_latest_per_batch(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest update for each key in each batch."""
    return first_per_group(changes, [table.key, "batch_id"], [desc(table.updated_at)])


def get_first_batch_per_key(
    changes: DataFrame, key: str, alias: str = "batch_id"
) -> DataFrame:
    """Return each key with its minimum ``batch_id``, in the column named by ``alias``."""
    return changes.groupBy(key).agg(F.min("batch_id").alias(alias))


def to_baseline_changes(df: DataFrame) -> DataFrame:
    """Assign the baseline batch id so stored rows sort as the oldest change log entries."""
    return df.withColumn("batch_id", lit(BASELINE_BATCH_ID))


def coalesce_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return one row per key with each column's latest non-null value by ``batch_id``.

    ``changes`` must have at most one row per key and ``batch_id``. Null means "not supplied" and
    never overwrites a value.
    """
    latest_values = [
        expr(
            f"max_by({name}, CASE WHEN {name} IS NOT NULL THEN batch_id END) AS {name}"
        )
        for name in _value_columns(changes, key)
    ]
    return changes.groupBy(key).agg(*latest_values)


def coalesce_changes_per_batch(changes: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`coalesce_changes`, but return each key's state after every batch it appears in.

    A key has at most one row per batch, so window partitions stay small even for hot keys.
    """
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY batch_id ROWS UNBOUNDED PRECEDING"
    )
    latest_values = [
        f"last({name}) IGNORE NULLS OVER ({window_spec}) AS {name}"
        for name in _value_columns(changes, *keys)
    ]
    return changes.selectExpr(*keys, "batch_id", *latest_values)


def flag_new_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and batch, with ``is_new`` true for the key's first batch."""
    batches = changes.groupBy(*keys).agg(collect_set("batch_id").alias("batches"))
    return batches.withColumn("batch_id", explode("batches")).select(
        *keys, "batch_id", (col("batch_id") == array_min("batches")).alias("is_new")
    )


def _value_columns(changes: DataFrame, *keys: str) -> list[str]:
    return [name for name in changes.columns if name not in (*keys, "batch_id")]
