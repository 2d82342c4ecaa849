"""Tests for aggregation with bounded task sizes."""

import pytest
from pyspark.sql.functions import count, count_distinct

from starloom.operators.grouping import aggregate_small_groups
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("n_rows", [0, 50, 1000])
def test_matches_group_by_with_null_and_skewed_keys(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 101, 1)) AS a",
        "IF(id % 5 = 0, NULL, 'x') AS b",
        "nullif(id % 7, 0) AS value",
    )
    aggregates = [count("*").alias("rows"), count_distinct("value").alias("values")]
    result = aggregate_small_groups(df, ["a", "b"], *aggregates, rows_per_task=100)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        df.groupBy("a", "b").agg(*aggregates)
    )
