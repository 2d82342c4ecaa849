"""Tests for schema conformance, joins and changelog processing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.model.operational import STORE
from starloom.model.tables import DATE, LONG, TEXT, columns
from starloom.operators.changelog import (
    get_latest_per_batch,
    get_current_rows,
    flag_new_keys,
    coalesce_changes,
    coalesce_changes_per_batch,
)
from starloom.operators.frames import conform_to_schema
from starloom.operators.joins import lookup, semi_join, anti_join, upsert
from starloom.operators.surrogate_keys import get_key_stats, generate_surrogate_keys
from starloom.quality.links import FOREIGN_KEY_TABLES, find_foreign_key_violations
from tests.support.compare import get_final_plan, collect_sorted_rows
from tests.support.tables import make_change_row, create_df, on_day


def test_conform_to_schema_casts_adds_and_drops_columns_by_name(spark):
    df = spark.createDataFrame(
        [("x", "a", "12")], "extra string, label string, ID string"
    )
    schema = columns(id=LONG, day=DATE, label=TEXT)
    assert conform_to_schema(df, schema).schema == schema
    assert collect_sorted_rows(conform_to_schema(df, schema)) == [(12, None, "a")]


@pytest.mark.parametrize("may_be_hot", [True, False])
def test_null_join_keys_never_match(spark, may_be_hot):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "nobody")], "k long, name string"
    )
    result = lookup(df, lookup_df, "k", may_be_hot=may_be_hot)
    assert collect_sorted_rows(result) == [
        (1, "one"),
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert collect_sorted_rows(semi_join(df, lookup_df, "k", may_be_hot)) == [
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(anti_join(df, lookup_df, "k")) == [(2,), (None,)]


def test_lookup_splits_skewed_partition_when_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "hash(id) AS v"
    )
    lookup_df = spark.range(1000).groupBy(expr("id % 500 AS k")).count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("k").agg(F.sum("v"), F.max("count"))

    assert "skew=true" not in get_final_plan(
        aggregate_by_key(df.join(lookup_df, "k", "left"))
    )
    assert "skew=true" in get_final_plan(aggregate_by_key(lookup(df, lookup_df, "k")))


def test_semi_join_without_skew_handling_shuffles_each_side_once(spark, as_if_large):
    left_df = spark.range(100).toDF("k")
    right_df = spark.range(50).selectExpr("id % 20 AS k")
    plan = get_final_plan(semi_join(left_df, right_df, "k", may_be_hot=False))
    assert plan.count("Exchange hashpartitioning") == 2


def test_all_foreign_keys_are_checked_in_one_join(odd_source, as_if_large):
    plan = get_final_plan(find_foreign_key_violations(odd_source))
    assert plan.count("Exchange hashpartitioning") == len(FOREIGN_KEY_TABLES) + 3


def test_upsert_replaces_whole_rows_and_adds_new_ones(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    changes = spark.createDataFrame([(2, None), (3, "c")], "k long, v string")
    assert collect_sorted_rows(upsert(base, changes, "k")) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


def test_batch_order_takes_precedence_over_update_time(spark):
    late_row = make_change_row(STORE, 1, batch=2, at=on_day(1), store_name="came late")
    changelog = create_df(
        spark,
        STORE,
        [
            make_change_row(STORE, 1, at=on_day(5), store_name="newest"),
            make_change_row(STORE, 1, at=on_day(4), store_name="superseded"),
            late_row,
            late_row,
        ],
    )
    assert collect_sorted_rows(get_current_rows(changelog, STORE), "store_name") == [
        ("came late",)
    ]
    assert collect_sorted_rows(
        get_latest_per_batch(changelog, STORE), "store_name"
    ) == [("came late",), ("newest",)]


def test_current_rows_apply_window_group_limit_before_shuffle(odd_source):
    _, before_shuffle = get_final_plan(odd_source.current(STORE)).split(
        "Exchange hashpartitioning"
    )
    assert "WindowGroupLimit" in before_shuffle


def test_coalesce_changes_keeps_latest_non_null_value(spark):
    changes = spark.createDataFrame(
        [(1, 3, None, None), (1, 1, "a", "x"), (1, 2, "b", None), (2, 2, None, None)],
        "k long, batch_id long, left string, right string",
    )
    assert collect_sorted_rows(coalesce_changes(changes, "k")) == [
        (1, "b", "x"),
        (2, None, None),
    ]
    assert collect_sorted_rows(
        coalesce_changes_per_batch(changes, "k").where("k = 1")
    ) == [
        (1, 1, "a", "x"),
        (1, 2, "b", "x"),
        (1, 3, "b", "x"),
    ]


def test_key_is_flagged_new_only_in_its_first_batch(spark):
    changelog = spark.createDataFrame(
        [(1, 5), (1, 2), (1, 2), (2, 5)], "k long, batch_id long"
    )
    assert collect_sorted_rows(flag_new_keys(changelog, ["k"])) == [
        (1, 2, True),
        (1, 5, False),
        (2, 5, True),
    ]


def test_surrogate_keys_continue_from_max_ordered_by_batch_then_id(spark, as_if_large):
    dimension = spark.createDataFrame([(4, 70), (8, 3)], "k long, surrogate_key long")
    changelog = spark.createDataFrame(
        [(9, 1), (1, 2), (4, 1), (5, 1), (5, 2)], "k long, batch_id long"
    )
    key_stats = get_key_stats(dimension)
    assert key_stats == (2, 70)
    keys = generate_surrogate_keys(
        changelog, dimension, "k", after=key_stats.highest_key
    )
    assert collect_sorted_rows(keys) == [(1, 73), (5, 71), (9, 72)]
