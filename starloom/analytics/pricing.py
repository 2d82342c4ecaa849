"""Pricing analytics: selling prices, discount and return rates, and price elasticity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    sequence,
)

from starloom.analytics.inputs import load_report_inputs
from starloom.functions.dates import day_of, week_start
from starloom.functions.numbers import safe_divide, total, widen_integer
from starloom.model.operational import PRODUCT
from starloom.model.star import NOT_AVAILABLE
from starloom.operators.joins import lookup
from starloom.plans.price_history import build_price_periods
from starloom.plans.sale_lines import WEB_CHANNEL, filter_paid_lines


def compute_weekly_price_gaps(sales: DataFrame) -> DataFrame:
    """Compute average selling price per channel for products and weeks with sales in both."""
    is_web = col("channel") == WEB_CHANNEL
    return (
        filter_paid_lines(sales)
        .where("sale_date IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("product_id", week_start("sale_date").alias("week_start"))
        .agg(
            total("quantity", is_web).alias("web_units"),
            total("quantity", ~is_web).alias("store_units"),
            total("amount_cents", is_web).alias("web_cents"),
            total("amount_cents", ~is_web).alias("store_cents"),
        )
        .where("web_units > 0 AND store_units > 0")
        .withColumn("web_price_cents", expr("web_cents / web_units"))
        .withColumn("store_price_cents", expr("store_cents / store_units"))
        .withColumn("price_ratio", expr("store_price_cents / web_price_cents"))
        .drop("web_cents", "store_cents")
    )


def compute_revenue_waterfall(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the waterfall from list value to net revenue per category, brand and channel."""
    is_return = col("is_return")
    valid_sales = sales.dropna(subset=["quantity", "list_cents", "amount_cents"])
    return (
        lookup(
            valid_sales,
            products.select("product_id", "category", "brand"),
            "product_id",
        )
        .fillna(NOT_AVAILABLE, ["category", "brand"])
        .groupBy("category", "brand", "channel")
        .agg(
            total(expr("quantity * list_cents"), ~is_return).alias("list_value_cents"),
            total("amount_cents", ~is_return).alias("paid_cents"),
            (-total("amount_cents", is_return)).alias("refund_cents"),
        )
        .withColumns(
            {
                "net_cents": expr("paid_cents - refund_cents"),
                "discount_rate": safe_divide(
                    expr("list_value_cents - paid_cents"), "list_value_cents"
                ),
                "return_rate": safe_divide("refund_cents", "paid_cents"),
            }
        )
    )


def compute_price_change_impact(
    sales: DataFrame, periods: DataFrame, days: int
) -> DataFrame:
    """Compare units and revenue before and after each price change, excluding the change date.

    Sales are pre-aggregated by product and day, and each change joins only to the dates within
    ``days`` days of it.
    """
    daily_sales = (
        sales.where("NOT is_return")
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("units"), F.sum("amount_cents").alias("cents"))
    )
    date_spine = (
        periods.where("period_number > 1")
        .withColumn("change_date", day_of("valid_from"))
        .withColumn("offset", explode(sequence(lit(-days), lit(days))))
        .withColumn("sale_date", date_add("change_date", "offset"))
    )
    is_before = col("offset") < 0
    is_after = col("offset") > 0
    return (
        lookup(date_spine, daily_sales, ["product_id", "sale_date"])
        .groupBy(
            "product_id",
            "period_number",
            "change_date",
            "previous_cents",
            "price_cents",
        )
        .agg(
            total("units", is_before).alias("units_before"),
            total("units", is_after).alias("units_after"),
            total("cents", is_before).alias("cents_before"),
            total("cents", is_after).alias("cents_after"),
        )
        .withColumn("unit_ratio", safe_divide("units_after", "units_before"))
    )


def estimate_category_elasticities(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per category as the OLS slope of log quantity on log paid price.

    The model has product fixed effects, so the slope is the within-product sum of cross-products
    (Sxy) divided by the within-product sum of squares (Sxx), both of which are simple aggregates.
    """
    valid_sales = filter_paid_lines(sales).where(
        col("amount_cents") <= widen_integer("quantity") * col("list_cents")
    )
    log_price = log("paid_price")
    log_quantity = log("quantity")
    product_stats = valid_sales.groupBy("product_id").agg(
        count("*").alias("lines"),
        (F.min("paid_price") < F.max("paid_price")).alias("price_varies"),
        regr_sxy(log_quantity, log_price).alias("covariation"),
        regr_sxx(log_quantity, log_price).alias("variation"),
    )
    price_varies = col("price_varies")
    return (
        product_stats.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("lines").alias("observations"),
            count("*").alias("products"),
            safe_divide(
                total("covariation", price_varies), total("variation", price_varies)
            ).alias("elasticity"),
        )
    )


def channel_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's weekly average selling price on the web and in stores."""
    return compute_weekly_price_gaps(
        load_report_inputs(spark, data_dir).anonymous_sales()
    )


def discount_and_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discount and return rates per category, brand and channel."""
    inputs = load_report_inputs(spark, data_dir)
    return compute_revenue_waterfall(inputs.anonymous_sales(), inputs.products())


def price_change_impact(
    spark: SparkSession, data_dir: str, *, days: int = 14
) -> DataFrame:
    """Report units and revenue before and after each list price change."""
    inputs = load_report_inputs(spark, data_dir)
    periods = build_price_periods(inputs.source.read(PRODUCT))
    return compute_price_change_impact(inputs.anonymous_sales(), periods, days)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    inputs = load_report_inputs(spark, data_dir)
    return estimate_category_elasticities(inputs.anonymous_sales(), inputs.products())
