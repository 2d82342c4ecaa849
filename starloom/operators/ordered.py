"""Row numbers and running aggregates over ordered data too large for one task.

A regular window sorts each group, or the whole table, in a single task. This module instead range
partitions the rows into balanced slices, processes each slice independently, and shares only
per-slice summaries between them. Range boundaries are sampled, so the slices are materialized once
to shared storage to keep them stable across downstream steps and retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize

MAX_ROWS_PER_WINDOW = 100_000

_MAX_BROADCAST_KEYS = 500_000

_SLICE = "_slice"
_INDEX = "_index"
_GROUP = "_group"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_SLICE = 2**33


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed within a slice and combined across slices."""

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, carryover_col: str | None = None) -> Column:
        """Evaluate over a window, combining with ``carryover_col`` if the window is a slice."""
        return self.combine(
            self.along(self.value, window),
            col(carryover_col) if carryover_col else lit(None),
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum the preceding rows in the group, defaulting to 0 if there are none."""
    return RunningAggregate(
        value,
        along=lambda column, window: F.sum(column).over(_preceding_rows_window(window)),
        summarize=F.sum,
        combine=lambda local, carryover: coalesce(local, lit(0))
        + coalesce(carryover, lit(0)),
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value from the preceding rows in the group."""
    return RunningAggregate(
        value,
        along=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        summarize=lambda column: max_by(column, when(column.isNotNull(), col(_INDEX))),
        combine=coalesce,
    )


def next_value(value: Column) -> RunningAggregate:
    """Take the value from the next row in the group. Values must be non-null."""
    return RunningAggregate(
        value,
        along=lambda column, window: lead(column).over(window),
        summarize=lambda column: min_by(column, _INDEX),
        combine=coalesce,
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. The ordering must have no ties."""
    sliced = _assign_slices(df, order_by)
    slice_sizes = dict(sliced.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))),
        initial=start,
    )
    slice_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col(_SLICE)
    ]
    row_number = slice_offset + col(_INDEX) % _ROWS_PER_SLICE
    return sliced.withColumn(output_col, row_number).drop(_SLICE, _INDEX)


def with_running(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    max_rows: int = MAX_ROWS_PER_WINDOW,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group. The ordering must have no ties within a group.

    Groups of up to ``max_rows`` rows use a regular window; larger groups are sliced. With no
    grouping columns, all rows form one sliced group. Null is treated as a regular group key.
    """
    if not group_cols:
        return _compute_running_in_slices(df, group_cols, order_by, aggregates)
    small_groups, large_groups = split_by_group_size(df, group_cols, max_rows)
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    small_result = small_groups.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if large_groups is None:
        return small_result
    return small_result.unionByName(
        _compute_running_in_slices(large_groups, group_cols, order_by, aggregates)
    )


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    Sizing reads only the group keys. The input is materialized only when a split is needed.
    """
    group_key = struct(*group_cols).alias(_GROUP)
    oversized = (
        df.groupBy(*group_cols).count().where(col("count") > max_rows).select(group_key)
    )
    if oversized.isEmpty():
        return df, None
    keyed, skewed_keys = materialize(df).select("*", group_key), materialize(oversized)
    # Prefer a broadcast: shuffling on these keys would send each oversized group to a single task.
    skewed_keys = (
        broadcast(skewed_keys)
        if skewed_keys.count() <= _MAX_BROADCAST_KEYS
        else skewed_keys
    )
    small_groups, large_groups = (
        lookup(keyed, skewed_keys, _GROUP, how) for how in ("left_anti", "left_semi")
    )
    return small_groups.drop(_GROUP), large_groups.drop(_GROUP)


def _compute_running_in_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    group_key = struct(*group_cols) if group_cols else lit(0)
    sliced = _assign_slices(df.withColumn(_GROUP, group_key), [*group_cols, *order_by])
    slice_window = Window.partitionBy(*group_cols, _SLICE).orderBy(_INDEX)
    running_cols = [
        agg.over(slice_window, f"_far_{name}").alias(name)
        for name, agg in aggregates.items()
    ]
    # Safe to broadcast: the carryover has at most two rows per slice.
    carryover = broadcast(_compute_slice_carryover(sliced, aggregates))
    return sliced.join(carryover, [_SLICE, _GROUP], "left").select(
        *df.columns, *running_cols
    )


def _assign_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        _SLICE: spark_partition_id(),
        _INDEX: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _compute_slice_carryover(
    sliced: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the carryover for each slice's first and last group; only these can span slices."""
    boundary_keys = array_distinct(array(F.min(_GROUP), F.max(_GROUP)))
    boundary_groups = (
        sliced.groupBy(_SLICE)
        .agg(boundary_keys.alias(_GROUP))
        .withColumn(_GROUP, explode(_GROUP))
    )
    summaries = (
        sliced.join(broadcast(boundary_groups), [_SLICE, _GROUP], "left_semi")
        .groupBy(_SLICE, _GROUP)
        .agg(
            *[agg.summarize(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    cross_slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carryover_cols = [
        agg.along(col(name), cross_slice_window).alias(f"_far_{name}")
        for name, agg in aggregates.items()
    ]
    return summaries.select(_SLICE, _GROUP, *carryover_cols)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
