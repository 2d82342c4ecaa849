"""Lookup joins on keys that may be skewed or null.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only when each side
reads directly from its own shuffle and no downstream operator relies on the join's partitioning. A
typical lookup against an aggregate on the join key does not qualify, leaving a hot key in one
task. These joins compare key expressions that Spark partitions differently from the raw columns,
so skew join optimization applies. Spark still broadcasts small sides based on its size estimate.

Two consecutive joins on the same key would share their partitioning again, so materialize the
intermediate result. The key expressions add a second shuffle on the aggregated side. Pass
``may_be_hot=False`` to avoid it when each key is known to have a small, bounded number of rows.

Spark underestimates the size of a narrow projection of compressed files, so it could collect
millions of keys for a broadcast. Pass any join side that grows with the data through
:func:`shuffle_if_large_files` or :func:`shuffle_if_many_rows`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from starloom.runtime.files import input_size_exceeds

MAX_BROADCAST_FILE_BYTES = 2**20
MAX_BROADCAST_ROWS = 100_000


def shuffle_if_large_files(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast, unless the input files are small."""
    return df.hint("merge") if input_size_exceeds(df, MAX_BROADCAST_FILE_BYTES) else df


def shuffle_if_many_rows(df: DataFrame) -> DataFrame:
    """Like :func:`shuffle_if_large_files`, but still broadcast small results from large files.

    The row count triggers a job, which is worthwhile if a broadcast avoids shuffling a full table.
    """
    if not input_size_exceeds(df, MAX_BROADCAST_FILE_BYTES):
        return df
    return df.hint("merge" if df.count() > MAX_BROADCAST_ROWS else "broadcast")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    spread_by: str | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Join to a lookup table with a small, bounded number of rows per key. Null keys never match.

    ``where`` is an additional join condition. Join keys appear once in the result. For an id that
    is often null, ``spread_by`` names a high-cardinality column used to salt the null keys, which
    would otherwise all land in one partition.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in _normalize_join_keys(on)}
    non_null_df = lookup_df.where(
        " AND ".join(f"{key} IS NOT NULL" for key in key_aliases)
    )
    dtypes = dict(lookup_df.dtypes)
    predicates = (
        (
            _key_equality_sql(key, alias, dtypes[key], spread_by)
            if may_be_hot
            else f"{key} = {alias}"
        )
        for key, alias in key_aliases.items()
    )
    condition = expr(" AND ".join(predicates))
    if where is not None:
        condition &= where
    return df.join(non_null_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_as_of(
    df: DataFrame, periods: DataFrame, on: str, date_col: str
) -> DataFrame:
    """Left join each row to the period in effect for its key on the date in ``date_col``.

    A period runs from ``first_day`` (inclusive) to ``end_day`` (exclusive, null if open-ended).
    """
    in_period = expr(
        f"first_day <= {date_col} AND (end_day IS NULL OR {date_col} < end_day)"
    )
    return lookup(df, periods, on, where=in_period).drop("first_day", "end_day")


def semi_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], may_be_hot: bool = True
) -> DataFrame:
    """Return rows whose join key exists in ``other``."""
    keys = other.select(*_normalize_join_keys(on)).distinct()
    return lookup(df, keys, on, "left_semi", may_be_hot=may_be_hot)


def anti_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return rows whose join key is null or does not exist in ``other``."""
    return lookup(
        df, other.select(*_normalize_join_keys(on)).distinct(), on, "left_anti"
    )


def upsert(base: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Replace matching rows in full and insert new ones. Keys must be unique on both sides."""
    unchanged = base.join(
        changes.select(*_normalize_join_keys(key)),
        _normalize_join_keys(key),
        "left_anti",
    )
    return changes.unionByName(unchanged, allowMissingColumns=True)


def build_range_filters(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Build a range filter per column from its min and max in ``df``, for predicate pushdown."""
    # Collect bounds as strings so Python does not apply the local time zone to timestamps.
    min_max_exprs = [
        array(F.min(name), F.max(name)).cast("array<string>") for name in cols
    ]
    return {
        name: col(name).between(
            *[lit(bound).cast(df.schema[name].dataType) for bound in bounds]
        )
        for name, bounds in zip(
            cols, df.agg(*min_max_exprs).first() if cols else (), strict=True
        )
    }


def semi_join_with_pruning(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Run :func:`semi_join` on a few recent keys, with a range filter to skip older files."""
    return semi_join(df.where(build_range_filters(other, [on])[on]), other, on)


def _key_equality_sql(
    key: str, lookup_key: str, dtype: str, spread_by: str | None
) -> str:
    if dtype != "bigint":
        return f"{key} <=> {lookup_key}"
    # The bitwise complement is still a single long, so Spark can use its fastest hash table.
    if spread_by:
        return f"coalesce(~{key}, xxhash64({spread_by})) = ~{lookup_key} AND {key} IS NOT NULL"
    return f"~{key} = ~{lookup_key}"


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
