"""Approximate aggregates using mergeable sketches, which shuffle only a few kilobytes per group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
)

from starloom.analytics.inputs import load_report_inputs
from starloom.functions.dates import week_start
from starloom.plans.product_dimension import with_category
from starloom.plans.sale_lines import filter_paid_lines, filter_purchases

# A HyperLogLog sketch with 2**13 registers has a standard error of about 1.2%.
HLL_PRECISION = 13

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A frequent-items sketch of this size overcounts by less than 0.05% of the sale lines. A 0.15%
# threshold therefore includes every product with a share of at least 0.2% and none below 0.1%.
TRACKED_PRODUCTS = 6000
BEST_SELLER_SHARE = 0.0015
MAX_BEST_SELLERS = 1000


def estimate_rolling_buyers(
    sales: DataFrame, products: DataFrame, days: int
) -> DataFrame:
    """Count purchases and estimate distinct buyers per category and day over a rolling window."""
    rolling_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - days, 0)
    )
    buyers_estimate = hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window))
    return (
        with_category(filter_purchases(sales), products)
        .groupBy("category", "sale_date")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
        )
        .select(
            "category",
            "sale_date",
            F.sum("lines").over(rolling_window).alias("purchase_lines"),
            buyers_estimate.alias("buyers_estimate"),
        )
    )


def estimate_price_percentiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the :data:`PERCENTILES` of unit prices paid, per category and channel."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        with_category(filter_paid_lines(sales), products)
        .groupBy("category", "channel")
        .agg(
            count("*").alias("line_count"),
            percentile_approx("paid_price", fractions, QUANTILE_ACCURACY).alias(
                "price_cents"
            ),
        )
        .withColumn("percentile", lit(list(PERCENTILES)))
        .withColumn("band", explode(arrays_zip("percentile", "price_cents")))
        .select(
            "category", "channel", "band.percentile", "line_count", "band.price_cents"
        )
    )


def estimate_weekly_best_sellers(sales: DataFrame) -> DataFrame:
    """Estimate line counts of products reaching :data:`BEST_SELLER_SHARE` per channel and week."""
    most_frequent = expr(
        f"approx_top_k(product_id, {MAX_BEST_SELLERS}, {TRACKED_PRODUCTS})"
    )
    return (
        sales.where(
            "NOT is_return AND sale_date IS NOT NULL AND product_id IS NOT NULL"
        )
        .groupBy("channel", week_start("sale_date").alias("week_start"))
        .agg(count("*").alias("week_lines"), most_frequent.alias("products"))
        .withColumn("product", explode("products"))
        .where(col("product.count") >= BEST_SELLER_SHARE * col("week_lines"))
        .selectExpr(
            "channel",
            "week_start",
            "product.item AS product_id",
            "week_lines",
            "product.count AS lines_estimate",
        )
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, *, days: int = 28
) -> DataFrame:
    """Estimate distinct buyers per category over a rolling window, across both channels."""
    inputs = load_report_inputs(spark, data_dir)
    return estimate_rolling_buyers(inputs.sales(), inputs.products(), days)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of unit prices paid per category and channel."""
    inputs = load_report_inputs(spark, data_dir)
    return estimate_price_percentiles(inputs.anonymous_sales(), inputs.products())


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently sold products per channel and week."""
    return estimate_weekly_best_sellers(
        load_report_inputs(spark, data_dir).anonymous_sales()
    )
