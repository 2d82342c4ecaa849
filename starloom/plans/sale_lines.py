"""Web order lines and store POS lines standardized to a common schema.

A sale line has a channel, a date and amounts in cents. Quantity and amount are negated for
returns. Nulls are preserved, as are lines with unknown products, stores or customers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from starloom.functions.dates import day_of
from starloom.functions.numbers import to_cents
from starloom.functions.text import normalize_code
from starloom.model.operational import CUSTOMER, ORDER, ORDER_LINE, POS_LINE
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.sources.base import Source
from starloom.storage.warehouse import open_source

WEB_CHANNEL = "web"
STORE_CHANNEL = "store"

SALE_COLUMNS = (
    "channel",
    "sale_id",
    "order_id",
    "sale_date",
    "customer_id",
    "product_id",
    "store_id",
    "is_return",
    "quantity",
    "list_cents",
    "amount_cents",
)


def standard_orders(orders: DataFrame) -> DataFrame:
    """Map orders to the sale line column names. A null cancellation flag is treated as false."""
    return orders.select(
        "order_id",
        "customer_id",
        col("order_execution_time").alias("ordered_at"),
        day_of("order_execution_time").alias("sale_date"),
        col("order_shipping_address_id").alias("shipping_address_id"),
        to_cents("order_shipping_cost").alias("shipping_cost_cents"),
        col("order_cancelled").eqNullSafe(True).alias("is_cancelled"),
        "batch_id",
        col(ORDER.updated_at).alias("updated_at"),
    )


def standard_order_lines(lines: DataFrame) -> DataFrame:
    """Convert order lines to sale lines, without the order's date and customer."""
    return lines.select(
        lit(WEB_CHANNEL).alias("channel"),
        col("order_line_item_id").alias("sale_id"),
        "order_id",
        col("order_line_item_product_id").alias("product_id"),
        lit(False).alias("is_return"),
        col("order_line_item_quantity").alias("quantity"),
        to_cents("order_line_item_unit_price").alias("list_cents"),
        to_cents("order_line_item_total_price").alias("amount_cents"),
        "batch_id",
        col(ORDER_LINE.updated_at).alias("updated_at"),
    )


def standard_till_lines(lines: DataFrame, *extra: Column | str) -> DataFrame:
    """Convert POS lines to sale lines, with a loyalty number instead of a customer id."""
    is_return = normalize_code("store_sales_transaction_type").eqNullSafe("RETURN")
    sign = when(is_return, -1).otherwise(1)
    return lines.select(
        lit(STORE_CHANNEL).alias("channel"),
        col("store_sales_id").alias("sale_id"),
        col("store_sales_transaction_date").alias("sale_date"),
        col("store_sales_loyalty_number").alias("loyalty_number"),
        col("store_sales_product_id").alias("product_id"),
        col("store_sales_store_id").alias("store_id"),
        is_return.alias("is_return"),
        (sign * col("store_sales_quantity")).alias("quantity"),
        to_cents("store_sales_unit_price").alias("list_cents"),
        (sign * to_cents("store_sales_total_price")).alias("amount_cents"),
        "batch_id",
        col(POS_LINE.updated_at).alias("updated_at"),
        *extra,
    )


def get_card_holders(customers: DataFrame) -> DataFrame:
    """Return the lowest customer id ever associated with each loyalty number."""
    return (
        customers.where("customer_loyalty_number IS NOT NULL")
        .groupBy(col("customer_loyalty_number").alias("loyalty_number"))
        .agg(F.min("customer_id").alias("customer_id"))
    )


def web_sales(source: Source) -> DataFrame:
    """Inner-join the current order lines to their orders, excluding cancelled orders."""
    orders = standard_orders(source.current(ORDER)).where("NOT is_cancelled")
    lines = standard_order_lines(source.current(ORDER_LINE))
    return lookup(lines, orders.drop("batch_id", "updated_at"), "order_id", "inner")


def till_sales(source: Source) -> DataFrame:
    """Return the current POS lines as sale lines."""
    return standard_till_lines(source.current(POS_LINE))


def sale_lines(source: Source) -> DataFrame:
    """Return the union of web and store sales, projected to :data:`SALE_COLUMNS`."""
    card_holders = get_card_holders(source.read(CUSTOMER))
    store_sales = lookup(
        till_sales(source), card_holders, "loyalty_number", spread_by="sale_id"
    )
    return union_all([web_sales(source), store_sales]).select(*SALE_COLUMNS)


def sale_lines_without_customer(source: Source) -> DataFrame:
    """Return :func:`sale_lines` without ``customer_id``, avoiding the loyalty number join."""
    sales = union_all([web_sales(source), till_sales(source)])
    return sales.select(*SALE_COLUMNS).drop("customer_id")


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Keep non-return sale lines that have a customer and a date."""
    return sales.where(
        "NOT is_return AND customer_id IS NOT NULL AND sale_date IS NOT NULL"
    )


def filter_paid_lines(sales: DataFrame) -> DataFrame:
    """Keep non-return lines with positive quantity and amount, and add ``paid_price`` per unit."""
    paid_lines = sales.where("NOT is_return AND quantity > 0 AND amount_cents > 0")
    return paid_lines.withColumn("paid_price", try_divide("amount_cents", "quantity"))


def sales_harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web and store sale lines with standardized dates, customers, signs and amounts."""
    return sale_lines(open_source(spark, data_dir))
