"""List price history, ordered by update time to handle late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, max_by

from starloom.functions.dates import day_of
from starloom.functions.numbers import to_cents
from starloom.model.operational import PRODUCT
from starloom.operators.joins import lookup_as_of
from starloom.operators.ordered import (
    count_before,
    last_before,
    next_value,
    with_running,
)
from starloom.storage.warehouse import open_source


def get_price_points(products: DataFrame) -> DataFrame:
    """Return non-null prices per product and update time, breaking ties by highest batch id."""
    return (
        products.groupBy("product_id", col("product_updated_at").alias("valid_from"))
        .agg(max_by(to_cents("product_unit_cost"), "batch_id").alias("price_cents"))
        .where("price_cents IS NOT NULL")
    )


def build_price_periods(products: DataFrame) -> DataFrame:
    """Return one row per product and period of constant price, with no overlaps or gaps."""
    price_points = with_running(
        get_price_points(products),
        ["product_id"],
        ["valid_from"],
        previous_cents=last_before(col("price_cents")),
    )
    periods = with_running(
        price_points.where("price_cents IS DISTINCT FROM previous_cents"),
        ["product_id"],
        ["valid_from"],
        earlier_periods=count_before(),
        valid_to=next_value(col("valid_from")),
    )
    return periods.select(
        "product_id",
        (col("earlier_periods") + 1).cast("int").alias("period_number"),
        "valid_from",
        "valid_to",
        "price_cents",
        "previous_cents",
    )


def with_catalogue_price(df: DataFrame, prices: DataFrame, date_col: str) -> DataFrame:
    """Add ``catalogue_cents``, the product's end-of-day price, from price points or periods.

    Prices are first reduced to the last one per day, so the number of days bounds the join fan-out.
    """
    product_window = Window.partitionBy("product_id").orderBy("first_day")
    daily_prices = (
        prices.groupBy("product_id", day_of("valid_from").alias("first_day"))
        .agg(max_by("price_cents", "valid_from").alias("catalogue_cents"))
        .withColumn("end_day", lead("first_day").over(product_window))
    )
    return lookup_as_of(df, daily_prices, "product_id", date_col)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of constant list price for every product."""
    return build_price_periods(open_source(spark, data_dir).read(PRODUCT))
