"""Tests for row numbers, running values and sessionization across partition boundaries."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, last, lead, lit

from starloom.operators.ordered import (
    count_before,
    last_before,
    next_value,
    sum_before,
    with_row_number,
    with_running,
)
from starloom.operators.sessions import with_session_start
from tests.support.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a group with half the rows, a null group and many small groups; `mark` is mostly null."""
    return spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 7 > 1 THEN id % 101 END AS g",
        "pmod(hash(id), 13) - 6 AS v",
        "if(id % 331 = 0, struct(id), NULL) AS mark",
    )


def test_row_numbers_are_consecutive_in_sort_order(rows):
    numbered_df = with_row_number(rows, [desc("v"), "id"], "n", start=10)
    sorted_rows = sorted(rows.collect(), key=lambda row: (-row.v, row.id))
    assert collect_sorted_rows(numbered_df, "n", "id") == [
        (10 + i, row.id) for i, row in enumerate(sorted_rows)
    ]


@pytest.mark.parametrize(
    ("group", "max_rows"), [(["g"], 0), (["g"], 100), (["g"], 5000), ([], 0)]
)
def test_running_values_match_native_window_functions(rows, group, max_rows):
    order = [desc("v"), "id"]
    window = Window.partitionBy(*group).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*",
        count("*").over(preceding_window),
        coalesce(F.sum("v").over(preceding_window), lit(0)),
        last("mark", ignorenulls=True).over(preceding_window),
        lead("id").over(window),
    )
    result = with_running(
        rows,
        group,
        order,
        max_rows,
        n=count_before(),
        total=sum_before(col("v")),
        last_mark=last_before(col("mark")),
        next_id=next_value(col("id")),
    )
    assert_same_rows(result.collect(), expected.collect())


def test_empty_input(rows):
    empty_df = rows.where("id < 0")
    assert with_row_number(empty_df, ["id"], "n").collect() == []
    assert with_running(empty_df, ["g"], ["id"], n=count_before()).collect() == []


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(minutes=7)])
def test_new_session_starts_only_when_gap_is_exceeded(spark, gap):
    rng = random.Random(3)
    origin = datetime(1969, 12, 31, 20)
    events = sorted(
        (rng.randrange(3), origin + timedelta(minutes=rng.randrange(480)))
        for _ in range(250)
    )
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        start = previous = None
        for _, time in key_events:
            start = time if previous is None or time - previous > gap else start
            previous = time
            expected.append((key, time, start))
    df = spark.createDataFrame(events, "k int, t timestamp_ntz")
    assert_same_rows(with_session_start(df, "k", "t", gap).collect(), expected)
