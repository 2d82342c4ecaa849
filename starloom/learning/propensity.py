"""Propensity models for repeat purchases and order cancellations."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    log,
    log1p,
)

from starloom.analytics.customers import compute_rfm_metrics
from starloom.analytics.inputs import load_report_inputs
from starloom.functions.dates import day_of
from starloom.functions.numbers import to_cents
from starloom.learning import CUTOFF_DATE
from starloom.model.operational import ORDER
from starloom.operators.changelog import get_current_rows, first_per_group
from starloom.plans.sale_lines import filter_purchases
from starloom.runtime.scratch import materialize

REPURCHASE_WINDOW = timedelta(days=28)
CANCELLATION_CUTOFF = date(2024, 5, 1)

# A small L2 penalty keeps the coefficients finite when the classes are separable.
_RIDGE_PENALTY = 1e-3


def fit_propensity_model(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    If the examples do not include both classes, no model can be fitted and every row gets the
    smoothed positive rate.
    """
    n_examples, n_positive = examples.agg(count("*"), count_if(label_col)).first()
    if n_positive in (0, n_examples):
        return lit((n_positive + 1) / (n_examples + 2))
    features = [feature.cast("double") for feature in features]
    training = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def predict_repurchase_probability(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return each existing buyer's repurchase probability and actual outcome.

    The prediction window starts at the cutoff. The model is trained on the preceding window, so
    all training labels come from before the cutoff.
    """
    daily_spend = materialize(
        filter_purchases(sales)
        .groupBy("customer_id", "sale_date")
        .agg(F.sum("amount_cents").alias("amount_cents"))
    )
    features = [
        log1p("recency_days"),
        log("purchase_days"),
        log1p(greatest("spend_cents", lit(0))),
    ]
    examples = _build_repurchase_examples(daily_spend, cutoff - REPURCHASE_WINDOW)
    probability = fit_propensity_model(materialize(examples), features, "bought_again")
    scored = _build_repurchase_examples(daily_spend, cutoff).withColumn(
        "probability", probability
    )
    return scored.drop("spend_cents")


def predict_cancellation_probability(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict cancellation probability for orders from the cutoff on, training on earlier orders.

    Features come only from an order's first version: shipping cost, time of day and missing fields.
    """
    first_versions = first_per_group(
        orders, ["order_id"], [ORDER.updated_at, "batch_id"]
    ).select(
        "order_id",
        col("order_execution_time").alias("ordered_at"),
        log1p(greatest(to_cents("order_shipping_cost"), lit(0)) / 100).alias(
            "log_shipping"
        ),
        isnull("customer_id").alias("is_anonymous"),
        isnull("order_shipping_address_id").alias("lacks_address"),
    )
    labels = get_current_rows(orders, ORDER).selectExpr(
        "order_id", "order_cancelled <=> true AS was_cancelled"
    )
    examples = materialize(first_versions.join(labels, "order_id"))
    quarter_of_day = floor(hour("ordered_at") / 6)
    features = [
        col("log_shipping"),
        col("log_shipping") ** 3,
        *[quarter_of_day == quarter for quarter in range(3)],
        col("is_anonymous"),
        col("lacks_address"),
    ]
    is_before_cutoff = day_of("ordered_at") < cutoff
    probability = fit_propensity_model(
        examples.where(is_before_cutoff), features, "was_cancelled"
    )
    return examples.where(~is_before_cutoff).select(
        "order_id", "ordered_at", "was_cancelled", probability.alias("probability")
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Score buyers by four-week repurchase probability to identify those at risk of churn."""
    return predict_repurchase_probability(
        load_report_inputs(spark, data_dir).sales(), cutoff
    )


def order_cancellation_scores(
    spark: SparkSession, data_dir: str, *, cutoff: date = CANCELLATION_CUTOFF
) -> DataFrame:
    """Score web orders by cancellation risk at order time, to adjust recent sales figures."""
    return predict_cancellation_probability(
        load_report_inputs(spark, data_dir).source.read(ORDER), cutoff
    )


def _build_repurchase_examples(daily_spend: DataFrame, as_of: date) -> DataFrame:
    in_window = (col("sale_date") >= as_of) & (
        col("sale_date") < as_of + REPURCHASE_WINDOW
    )
    labels = daily_spend.groupBy("customer_id").agg(
        bool_or(in_window).alias("bought_again")
    )
    return compute_rfm_metrics(daily_spend, as_of).join(labels, "customer_id")
