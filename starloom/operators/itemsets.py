"""Exact frequent itemset mining for baskets of any size.

Itemsets are extended one item at a time: two frequent itemsets that differ only in their last item
and occur in the same basket produce an occurrence of their union. A direct self-join is used only
when baskets contain few such itemsets.

Skewed baskets are handled by prefix filtering, as in set-similarity joins. Two itemsets that share
at least ``s`` baskets must share one that is not among the ``s - 1`` largest of either. Each
itemset's largest baskets are therefore excluded from the self-join and later probed only for
candidates generated elsewhere. No basket is ignored, and a huge one generates no pairs of its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, desc, expr, pmod, xxhash64

from starloom.operators.changelog import top_n_per_group
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize

SKEW_THRESHOLD = 256


def find_frequent_itemsets(
    occurrences: DataFrame,
    min_baskets: int,
    max_size: int,
    skew_threshold: int = SKEW_THRESHOLD,
) -> dict[int, DataFrame]:
    """Return itemsets of up to ``max_size`` items with support >= ``min_baskets``, keyed by size.

    ``occurrences`` has two non-null columns, basket and item, with no duplicate rows. Each result
    has the items ``item_1``, ``item_2``, ... in ascending order and the support count ``baskets``.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    df = occurrences.toDF("basket", "item_1")
    frequent = {1: _filter_by_support(df, min_baskets)}
    has_skew = True
    for size in range(2, max_size + 1):
        df = materialize(lookup(df, frequent[size - 1], _items(df), "left_semi"))
        skewed_groups = _count_group_sizes(df).where(col("size") > skew_threshold)
        # Groups only shrink as itemsets grow, so skip the check once no group is skewed.
        has_skew = has_skew and not skewed_groups.isEmpty()
        if has_skew:
            df = _extend_itemsets_skew_aware(
                df, skewed_groups, min_baskets, skew_threshold
            )
        else:
            df = _extend_itemsets(df, _to_extension_side(df), _group_columns(df))
        frequent[size] = _filter_by_support(df, min_baskets)
    return frequent


def _filter_by_support(df: DataFrame, min_baskets: int) -> DataFrame:
    counts = df.groupBy(*_items(df)).agg(count("*").alias("baskets"))
    return materialize(counts.where(col("baskets") >= min_baskets))


def _extend_itemsets_skew_aware(
    df: DataFrame, skewed_groups: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Return all occurrences of candidate itemsets, using prefix filtering to limit the join."""
    skewed_rows = lookup(df, skewed_groups, _group_columns(df), "inner")
    largest_first = [desc("size"), desc("basket")]
    ranked = top_n_per_group(
        skewed_rows, _items(df), largest_first, min_baskets - 1, "place"
    )
    deferred = materialize(ranked.select(*df.columns))
    paired = materialize(
        _extend_itemsets_tiled(df.join(deferred, df.columns, "left_anti"), tile_size)
    )

    candidates = paired.drop("basket").distinct()
    probed = _probe_candidates(
        candidates, deferred, _to_extension_side(df)
    ).unionByName(_probe_candidates(candidates, _to_extension_side(deferred), df))
    return paired.unionByName(probed.distinct())


def _probe_candidates(
    candidates: DataFrame, deferred: DataFrame, other_side: DataFrame
) -> DataFrame:
    """Find baskets deferred for one of a candidate's parent itemsets that contain the other."""
    probes = lookup(candidates, deferred, _items(deferred), "inner")
    return lookup(probes, other_side, other_side.columns, "left_semi")


def _extend_itemsets_tiled(df: DataFrame, tile_size: int) -> DataFrame:
    """Self-join within groups, salting the join key to spread large groups across tasks."""
    tile_counts = _count_group_sizes(df).withColumn(
        "tiles", ceil(col("size") / tile_size)
    )
    tiled = materialize(
        lookup(df, tile_counts.drop("size"), _group_columns(df), "inner")
    )
    salted = tiled.withColumn("tile", pmod(xxhash64(_items(df)[-1]), "tiles"))
    replicated = tiled.withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
    return _extend_itemsets(
        salted, _to_extension_side(replicated), [*_group_columns(df), "tile"]
    )


def _extend_itemsets(df: DataFrame, extensions: DataFrame, on: list[str]) -> DataFrame:
    last_col = _items(df)[-1]
    new_col = _items(extensions)[-1]
    return (
        df.join(extensions, on)
        .where(f"{last_col} < {new_col}")
        .select("basket", *_items(df), new_col)
    )


def _to_extension_side(df: DataFrame) -> DataFrame:
    """Rename the last item column to match its position in the extended itemset."""
    size = len(_items(df))
    return df.withColumnRenamed(f"item_{size}", f"item_{size + 1}")


def _count_group_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy(*_group_columns(df)).agg(count("*").alias("size"))


def _group_columns(df: DataFrame) -> list[str]:
    """Return the self-join keys: the basket and all items except the last."""
    return ["basket", *_items(df)[:-1]]


def _items(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("item_")]
