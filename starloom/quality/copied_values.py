"""Consistency checks that values copied together match a single row of the referenced table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, rint

from starloom.functions.numbers import is_finite
from starloom.model.operational import ADDRESS, ORDER, ORDER_LINE, PRODUCT, POS_LINE
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup, semi_join, anti_join
from starloom.sources.base import Source
from starloom.storage.warehouse import open_source

PRICE_TOLERANCE = 0.005

# Buckets are slightly narrower than the tolerance, so a match is at most two buckets away.
_BUCKETS_PER_UNIT = 256
_BUCKET_OFFSETS = [-2, -1, 0, 1, 2]


def find_address_mismatches(source: Source) -> DataFrame:
    """Return current orders whose shipping address exists but never belonged to their customer."""
    addresses = source.read(ADDRESS).selectExpr(
        "customer_address_id AS referenced_id", "customer_id"
    )
    orders = source.current(ORDER).selectExpr(
        f"'{ORDER.name}' AS source_table",
        "order_id AS row_id",
        "order_shipping_address_id AS referenced_id",
        "customer_id",
    )
    orders_with_keys = orders.where(
        "referenced_id IS NOT NULL AND customer_id IS NOT NULL"
    )
    unmatched = anti_join(orders_with_keys, addresses, ["referenced_id", "customer_id"])
    return semi_join(unmatched, addresses, "referenced_id")


def find_price_mismatches(source: Source) -> DataFrame:
    """Return current sales lines whose product exists but never had their unit price.

    Costs are grouped into narrow buckets, keeping only the minimum and maximum of each. A sale is
    therefore compared with at most five buckets, however often its product's cost has changed.
    """
    products = source.read(PRODUCT).selectExpr(
        "product_id AS referenced_id", "product_unit_cost"
    )
    cost_buckets = (
        products.where(is_finite("product_unit_cost"))
        .groupBy("referenced_id", _price_bucket("product_unit_cost").alias("own_band"))
        .agg(
            F.min("product_unit_cost").alias("low"),
            F.max("product_unit_cost").alias("high"),
        )
        .withColumn("step", explode(lit(_BUCKET_OFFSETS)))
        .selectExpr("referenced_id", "own_band + step AS band", "low", "high")
    )
    sales = union_all(
        source.current(table).selectExpr(
            f"'{table.name}' AS source_table",
            f"{table.key} AS row_id",
            f"{table.name}_product_id AS referenced_id",
            f"{table.name}_unit_price AS unit_price",
        )
        for table in (ORDER_LINE, POS_LINE)
    )
    bucketed = sales.where("unit_price IS NOT NULL").withColumn(
        "band", _price_bucket("unit_price")
    )
    is_close = (
        expr("least(abs(low - unit_price), abs(high - unit_price))") < PRICE_TOLERANCE
    )
    unmatched = lookup(
        bucketed, cost_buckets, ["referenced_id", "band"], "left_anti", where=is_close
    )
    return semi_join(unmatched.drop("band"), products, "referenced_id")


def dq_xref_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with another customer's address and sales with a mismatched unit price."""
    source = open_source(spark, data_dir)
    return union_all([find_address_mismatches(source), find_price_mismatches(source)])


def _price_bucket(price_column: str) -> Column:
    return rint(col(price_column) * _BUCKETS_PER_UNIT)
