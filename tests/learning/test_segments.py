"""Tests for clustering buyers into customer segments."""

import numpy as np
import pytest

from starloom.learning.segments import cluster_buyers, customer_segments
from tests.support.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows

BUYERS_SCHEMA = (
    "customer_id long, recency_days int, purchase_days long, spend_cents long"
)


def test_every_buyer_gets_a_segment(spark, data_dir):
    rows = customer_segments(spark, data_dir).collect()
    rfm_rows = fetch_sql_rows(data_dir, "FROM {{customer_rfm}}")
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in rfm_rows])
    assert {row.segment for row in rows} <= {1, 2, 3, 4, 5}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_five_segments_explain_most_of_the_variance(spark, test_data, scale):
    rows = np.array(customer_segments(spark, str(test_data / scale)).collect())
    features, segments = np.log1p(rows[:, 1:4].clip(0)), rows[:, 4]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {1, 2, 3, 4, 5}
    clusters = [features[segments == segment] for segment in range(1, 6)]
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.4 * (features**2).sum()
    )


def test_segments_do_not_depend_on_partitioning(spark):
    buyers_df = spark.range(2000).selectExpr(
        "id AS customer_id",
        "pmod(hash(id, 1), 180) + 1 AS recency_days",
        "pmod(hash(id, 2), 20) + 1 AS purchase_days",
        "pmod(hash(id, 3), 90000) - 100 AS spend_cents",
    )
    expected = collect_sorted_rows(cluster_buyers(buyers_df, 5))
    assert collect_sorted_rows(cluster_buyers(buyers_df.repartition(3), 5)) == expected


def test_buyers_with_identical_features_share_a_segment(spark):
    buyers_df = spark.createDataFrame(
        [(customer_id, 3, 1, 500) for customer_id in range(7)], BUYERS_SCHEMA
    )
    assert {row.segment for row in cluster_buyers(buyers_df, 5).collect()} == {1}
