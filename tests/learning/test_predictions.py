"""Tests for demand forecasting, propensity scoring and category prediction."""

import math
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from starloom.learning import CUTOFF_DATE
from starloom.learning.categories import predict_categories, product_category_fill
from starloom.learning.forecast import demand_forecast, forecast_demand
from starloom.learning.propensity import (
    CANCELLATION_CUTOFF,
    predict_cancellation_probability,
    order_cancellation_scores,
    repeat_purchase_scores,
    predict_repurchase_probability,
)
from starloom.model.operational import ORDER
from starloom.model.star import PRODUCT_DIM
from starloom.plans.product_dimension import get_product_attributes
from starloom.plans.sale_lines import sale_lines
from starloom.runtime.scratch import materialize
from starloom.sources.parquet import ParquetSource
from tests.support.compare import (
    assert_meets_specification,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.tables import create_df

SCORERS = {
    "repeat_purchase_outcomes": (repeat_purchase_scores, "bought_again", 0.70),
    "order_cancellation_outcomes": (order_cancellation_scores, "was_cancelled", 0.65),
}


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return ParquetSource(spark, sample_dir)


@pytest.fixture(scope="module")
def sales(sample):
    return materialize(sale_lines(sample))


def area_under_roc(rows, label_col):
    scores_pdf = pd.DataFrame([row.asDict() for row in rows])
    n_positive = scores_pdf[label_col].sum()
    n_negative = (~scores_pdf[label_col]).sum()
    rank_sum = scores_pdf["probability"].rank()[scores_pdf[label_col]].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def test_forecast_output_matches_specification(spark, data_dir):
    result_df = demand_forecast(spark, data_dir)
    actuals_and_baseline_df = result_df.drop("forecast_units")
    assert_meets_specification(
        actuals_and_baseline_df, "demand_actuals_and_baseline", data_dir
    )
    assert all(0 <= row.forecast_units < math.inf for row in result_df.collect())


def test_forecast_outperforms_flat_baseline(spark, large_sample_dir):
    rows = demand_forecast(spark, large_sample_dir).collect()
    model_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert model_error <= 0.8 * sum(
        abs(row.baseline_units - row.actual_units) for row in rows
    )


@pytest.mark.parametrize("days_of_history", [10, 73, 140])
def test_forecast_reproduces_weekly_seasonality(spark, days_of_history):
    days = [CUTOFF_DATE + timedelta(days=n) for n in range(-days_of_history, 28)]
    sales_df = spark.createDataFrame(
        [("web", 1, False, day, 10 * day.weekday()) for day in days],
        "channel string, product_id long, is_return boolean, sale_date date, quantity long",
    )
    for row in forecast_demand(
        sales_df, create_df(spark, PRODUCT_DIM, []), CUTOFF_DATE
    ).collect():
        assert row.forecast_units == pytest.approx(row.actual_units)


def test_forecast_ignores_sales_on_or_after_cutoff(sample, sales):
    def collect_forecast(sales_df):
        result_df = forecast_demand(
            sales_df, get_product_attributes(sample), CUTOFF_DATE
        )
        return result_df.drop("actual_units").collect()

    assert_same_rows(
        collect_forecast(sales),
        collect_forecast(sales.where(col("sale_date") < CUTOFF_DATE)),
    )


@pytest.mark.parametrize("name", SCORERS)
def test_propensity_output_matches_specification(spark, data_dir, name):
    result_df = SCORERS[name][0](spark, data_dir)
    assert_meets_specification(result_df.drop("probability"), name, data_dir)
    assert all(0 <= row.probability <= 1 for row in result_df.collect())


@pytest.mark.parametrize("name", SCORERS)
def test_propensity_scores_meet_minimum_auc(spark, large_sample_dir, name):
    job, label_col, min_auc = SCORERS[name]
    assert area_under_roc(job(spark, large_sample_dir).collect(), label_col) >= min_auc


def test_repurchase_probability_ignores_sales_on_or_after_cutoff(sales):
    def collect_scores(sales_df):
        return (
            predict_repurchase_probability(sales_df, CUTOFF_DATE)
            .drop("bought_again")
            .collect()
        )

    assert_same_rows(
        collect_scores(sales),
        collect_scores(sales.where(col("sale_date") < CUTOFF_DATE)),
    )


def test_cancellation_probability_ignores_labels_of_scored_orders(sample):
    def collect_scores(orders_df):
        return collect_sorted_rows(
            predict_cancellation_probability(orders_df, CANCELLATION_CUTOFF),
            "order_id",
            "probability",
        )

    orders_df = sample.read(ORDER)
    original_scores = collect_scores(orders_df)
    is_scored = expr(
        f"order_id IN ({', '.join(str(order_id) for order_id, _ in original_scores)})"
    )
    relabeled_df = orders_df.withColumn(
        "order_cancelled", is_scored | col("order_cancelled")
    )
    assert_same_rows(collect_scores(relabeled_df), original_scores)


def test_every_product_gets_a_category_seen_in_training(spark, data_dir):
    result_df = product_category_fill(spark, data_dir)
    assert_meets_specification(
        result_df.drop("predicted_category"), "category_splits", data_dir
    )
    rows = result_df.collect()
    train_categories = {row.category for row in rows if row.split_name == "train"}
    assert {row.predicted_category for row in rows} <= train_categories


def test_category_predictions_meet_minimum_holdout_accuracy(spark, sample_dir):
    holdout_rows = (
        product_category_fill(spark, sample_dir).where("split_name = 'test'").collect()
    )
    assert len(holdout_rows) >= 50
    assert sum(
        row.category == row.predicted_category for row in holdout_rows
    ) >= 0.6 * len(holdout_rows)


@pytest.mark.parametrize(
    ("first_category", "prediction"), [("N/A", None), ("TOYS", "TOYS")]
)
def test_category_prediction_with_zero_or_one_training_label(
    spark, first_category, prediction
):
    products = [
        {"surrogate_key": 1, "product_id": 1, "category": first_category},
        {"surrogate_key": 5, "product_id": 2, "category": "HELD OUT", "name": "kite"},
    ]
    result_df = predict_categories(create_df(spark, PRODUCT_DIM, products))
    assert collect_sorted_rows(result_df, "predicted_category") == [(prediction,)] * 2


def test_six_month_old_sale_affects_forecast(spark):
    def forecast_total_units(old_units):
        units_by_day_offset = {**dict.fromkeys(range(-200, 0), 10), -180: old_units}
        sales_df = spark.createDataFrame(
            [
                ("web", 1, False, CUTOFF_DATE + timedelta(days=n), units)
                for n, units in units_by_day_offset.items()
            ],
            "channel string, product_id long, is_return boolean, sale_date date, quantity long",
        )
        rows = forecast_demand(
            sales_df, create_df(spark, PRODUCT_DIM, []), CUTOFF_DATE
        ).collect()
        return sum(row.forecast_units for row in rows)

    assert forecast_total_units(10) == pytest.approx(280)
    assert forecast_total_units(1000) < 270


@pytest.mark.parametrize("n_categories", [2, 2000])
def test_learns_separable_categories_at_low_and_high_cardinality(spark, n_categories):
    products_df = spark.range(24_000).selectExpr(
        "id AS surrogate_key",
        "id AS product_id",
        f"concat('C', id div 12 % {n_categories}) AS category",
        f"concat('model', id div 12 % {n_categories}) AS name",
        "concat('a fine size', abs(hash(id)) % 7, ' colour', abs(hash(id, 1)) % 90) AS description",
        "concat('brand', abs(hash(id, 2)) % 40) AS brand",
    )
    holdout_df = predict_categories(products_df).where("split_name = 'test'")
    assert (
        holdout_df.selectExpr("avg(int(category = predicted_category))").first()[0]
        >= 0.95
    )
