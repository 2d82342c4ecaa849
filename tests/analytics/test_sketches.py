"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from starloom.analytics.sketches import (
    PERCENTILES,
    approx_best_sellers,
    approx_distinct_buyers,
    approx_price_quantiles,
    estimate_weekly_best_sellers,
)
from tests.support.compare import fetch_sql_rows


def test_distinct_buyers_within_error_bounds(spark, data_dir):
    exact_rows = sorted(fetch_sql_rows(data_dir, "FROM {{exact_rolling_buyers}}"))
    approx_rows = sorted(approx_distinct_buyers(spark, data_dir).collect())
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for row, (*_, buyer_count) in zip(approx_rows, exact_rows, strict=True):
        assert abs(row.buyers_estimate - buyer_count) <= max(0.05 * buyer_count, 2)


def test_price_quantiles_within_error_bounds(spark, data_dir):
    exact_prices = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, "FROM {{exact_paid_prices}}")
    }
    approx_rows = sorted(approx_price_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in approx_rows] == [
        (*key, p) for key in sorted(exact_prices) for p in PERCENTILES
    ]
    assert approx_rows == sorted(
        approx_rows, key=lambda row: (*row[:2], row.price_cents)
    )
    for category, channel, percentile, line_count, price in approx_rows:
        prices = exact_prices[category, channel]
        assert line_count == len(prices)
        assert bisect_left(prices, price) <= (percentile + 1) * len(prices) / 100 + 1
        assert bisect_right(prices, price) >= (percentile - 1) * len(prices) / 100 - 1


def assert_best_sellers(approx_rows, exact_rows):
    approx_by_key = {row[:3]: row for row in approx_rows}
    assert len(approx_by_key) == len(approx_rows)
    assert approx_by_key.keys() <= {row[:3] for row in exact_rows}
    for *key, line_count, week_lines in exact_rows:
        if row := approx_by_key.get(tuple(key)):
            assert row.week_lines == week_lines
            assert line_count >= 0.001 * week_lines
            assert abs(row.lines_estimate - line_count) <= 0.001 * week_lines
        else:
            assert line_count < 0.002 * week_lines


def test_best_sellers_within_error_bounds(spark, data_dir):
    approx_rows = approx_best_sellers(spark, data_dir).collect()
    assert_best_sellers(
        approx_rows, fetch_sql_rows(data_dir, "FROM {{exact_weekly_lines}}")
    )


def test_best_sellers_when_product_cardinality_exceeds_sketch_capacity(spark):
    sales_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "'web' AS channel",
        "DATE '2024-03-04' AS sale_date",
        "false AS is_return",
        "if(id % 2 = 0, -id, bigint(sqrt(pmod(hash(id), 100000)))) AS product_id",
    )
    exact_df = (
        sales_df.groupBy("channel", "sale_date", "product_id")
        .count()
        .selectExpr("*", "400000")
    )
    approx_rows = estimate_weekly_best_sellers(sales_df).collect()
    assert len(approx_rows) > 100
    assert_best_sellers(approx_rows, exact_df.collect())
