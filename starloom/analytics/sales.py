"""Consolidated web and in-store sales reports by day, category, state and store."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    rank,
    unix_date,
)

from starloom.analytics.inputs import load_report_inputs
from starloom.functions.dates import month_start
from starloom.functions.id_sets import bitmap_bit_mask, bitmap_word_index
from starloom.functions.numbers import safe_divide, total
from starloom.model.operational import ADDRESS
from starloom.model.star import NOT_AVAILABLE
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.plans.locations import location_columns
from starloom.plans.product_dimension import with_category
from starloom.plans.sale_lines import STORE_CHANNEL, WEB_CHANNEL, till_sales, web_sales
from starloom.plans.store_dimension import get_store_attributes
from starloom.sources.base import Source


def compute_daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate by channel and day, adding rolling 7-day, month-to-date and week-earlier totals."""
    daily_window = Window.partitionBy("channel").orderBy(unix_date("sale_date"))
    month_window = Window.partitionBy("channel", month_start("sale_date")).orderBy(
        "sale_date"
    )
    net_sum = F.sum("net_cents")
    return (
        sales.where("sale_date IS NOT NULL")
        .groupBy("channel", "sale_date")
        .agg(
            *_build_sales_aggregates(), count_distinct("customer_id").alias("customers")
        )
        .withColumn(
            "trailing_week_cents", net_sum.over(daily_window.rangeBetween(-6, 0))
        )
        .withColumns(
            {
                "month_to_date_cents": net_sum.over(month_window),
                "week_earlier_cents": coalesce(
                    net_sum.over(daily_window.rangeBetween(-7, -7)), lit(0)
                ),
            }
        )
    )


def build_sales_cube(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube over channel, category and month, with exact distinct customer counts.

    ``total_level`` is a bitmask of the rolled-up dimensions: channel (4), category (2) and month
    (1). Sale lines are pre-aggregated into customer bitmaps per cell before being expanded into
    the eight grouping sets.
    """
    dimensions = ["channel", "category", "sale_month"]
    grouping_sets = [
        ["word", *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    sums = [F.sum(name).alias(name) for name in ("line_count", "units", "net_cents")]
    total_level = grouping_id().cast("int").alias("total_level")
    return (
        with_category(sales, products)
        .withColumns(
            {
                "sale_month": month_start("sale_date"),
                "word": bitmap_word_index("customer_id"),
            }
        )
        .groupBy("word", *dimensions)
        .agg(
            *_build_sales_aggregates(),
            bit_or(bitmap_bit_mask("customer_id")).alias("bits"),
        )
        .groupingSets(grouping_sets, "word", *dimensions)
        .agg(total_level, *sums, bit_or("bits").alias("bits"))
        .groupBy("total_level", *dimensions)
        .agg(*sums, total(bit_count("bits")).alias("customers"))
    )


def compute_state_totals(source: Source) -> DataFrame:
    """Aggregate monthly sales by shipping state for web sales and store state for store sales."""
    addresses = source.current(ADDRESS).select(
        col(ADDRESS.key).alias("shipping_address_id"), *location_columns(ADDRESS)
    )
    sales_with_state = union_all(
        [
            lookup(web_sales(source), addresses, "shipping_address_id"),
            lookup(till_sales(source), get_store_attributes(source), "store_id"),
        ]
    )
    channel_filters = {
        name: col("channel") == name for name in (WEB_CHANNEL, STORE_CHANNEL)
    }
    return (
        sales_with_state.where("sale_date IS NOT NULL")
        .fillna(NOT_AVAILABLE, ["state"])
        .groupBy("state", month_start("sale_date").alias("sale_month"))
        .agg(
            *[
                count_if(condition).alias(f"{name}_lines")
                for name, condition in channel_filters.items()
            ],
            *[
                total("amount_cents", condition).alias(f"{name}_cents")
                for name, condition in channel_filters.items()
            ],
        )
    )


def compute_store_metrics(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each store's net sales per trading day, employee and square foot, and state rank."""
    store_totals = sales.groupBy("store_id").agg(
        total("amount_cents").alias("net_cents"),
        count_distinct("sale_date").alias("trading_days"),
    )
    state_window = Window.partitionBy("state").orderBy(desc("net_cents"))
    return (
        stores.join(store_totals, "store_id", "left")
        .fillna(0, ["net_cents", "trading_days"])
        .select(
            "store_id",
            "state",
            "net_cents",
            "trading_days",
            safe_divide("net_cents", "trading_days").alias("cents_per_day"),
            safe_divide("net_cents", "number_of_employees").alias("cents_per_employee"),
            safe_divide("net_cents", "sq_footage").alias("cents_per_sq_foot"),
            rank().over(state_window).alias("state_rank"),
        )
    )


def daily_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily net sales per channel, with trailing-week and month-to-date totals."""
    return compute_daily_totals(load_report_inputs(spark, data_dir).sales())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by channel, product category and month, with all subtotals."""
    inputs = load_report_inputs(spark, data_dir)
    return build_sales_cube(inputs.sales(), inputs.products())


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly web and store sales side by side for each state."""
    return compute_state_totals(load_report_inputs(spark, data_dir).source)


def store_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stores by net sales per trading day, employee and square foot."""
    inputs = load_report_inputs(spark, data_dir)
    return compute_store_metrics(inputs.channel_sales(STORE_CHANNEL), inputs.stores())


def _build_sales_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        total("quantity").alias("units"),
        total("amount_cents").alias("net_cents"),
    ]
