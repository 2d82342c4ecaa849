"""Tests for frequent itemset mining."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.operators.itemsets import find_frequent_itemsets
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("min_baskets", "crowd_size"), [(3, 1000), (3, 4), (5, 1), (1, 6)]
)
def test_counts_are_exact_for_any_large_basket_threshold(
    spark, min_baskets, crowd_size
):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(18), rng.choice([1, 2, 3, 4, 9]))) for _ in range(45)
    ]
    baskets += [list(range(18)), list(range(14)), list(range(6, 18))]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]

    frequent = find_frequent_itemsets(
        spark.createDataFrame(rows), min_baskets, 4, crowd_size
    )
    for size, itemsets_df in frequent.items():
        counts = Counter(
            subset for items in baskets for subset in combinations(items, size)
        )
        expected = [(*subset, n) for subset, n in counts.items() if n >= min_baskets]
        assert expected
        assert_same_rows(itemsets_df.collect(), expected)


def test_counts_large_baskets_without_enumerating_all_pairs(spark):
    """Enumerating the item pairs of the two large baskets would produce ten billion rows."""
    large_df = spark.range(200_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    single_item_df = spark.range(100_000).selectExpr("id + 10 AS basket", "id AS item")
    small_df = spark.createDataFrame([(5, 7), (5, 99_999)], "basket long, item long")
    frequent = find_frequent_itemsets(
        large_df.union(single_item_df).union(small_df), min_baskets=3, max_size=2
    )
    assert collect_sorted_rows(frequent[2]) == [(7, 99_999, 3)]
