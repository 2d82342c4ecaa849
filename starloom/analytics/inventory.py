"""Inventory analytics: warehouse stock levels and supplier performance."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    expr,
    last_day,
    lead,
    least,
    lit,
    max_by,
    months_between,
    when,
)

from starloom.analytics import REPORT_DATE
from starloom.analytics.inputs import load_report_inputs
from starloom.functions.dates import day_of, month_start
from starloom.functions.numbers import safe_divide, total
from starloom.functions.text import normalize_code
from starloom.model.operational import INVENTORY, PRODUCT, SUPPLIER
from starloom.operators.frames import union_all
from starloom.operators.ordered import sum_before, with_running
from starloom.plans.price_history import get_price_points, with_catalogue_price
from starloom.sources.base import Source

SUPPLY = "SUPPLY"
SHIPMENT = "SHIPMENT"
RETURN = "RETURN"

_STOCK_KEYS = ["product_id", "warehouse_id"]


def get_stock_movements(source: Source) -> DataFrame:
    """Return current stock movement events with a product, a warehouse and a positive quantity."""
    events = source.current(INVENTORY).select(
        "inventory_event_id",
        normalize_code("inventory_event_type").alias("kind"),
        col("inventory_product_id").alias("product_id"),
        col("inventory_warehouse_id").alias("warehouse_id"),
        col("inventory_supplier_id").alias("supplier_id"),
        col("inventory_ship_customer_id").alias("customer_id"),
        col("inventory_quantity").alias("quantity"),
        col("inventory_inserted_at").alias("moved_at"),
        day_of("inventory_inserted_at").alias("movement_date"),
    )
    return events.where(col("kind").isin(SUPPLY, SHIPMENT, RETURN)).where(
        "product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity > 0"
    )


def compute_daily_stock(movements: DataFrame) -> DataFrame:
    """Compute daily movement totals and closing stock. Stock starts at 0 and may go negative."""
    stock_window = Window.partitionBy(*_STOCK_KEYS).orderBy("movement_date")
    return (
        movements.groupBy(*_STOCK_KEYS, "movement_date")
        .agg(
            _sum_units(SUPPLY).alias("supplied"),
            _sum_units(SHIPMENT).alias("shipped"),
            _sum_units(RETURN).alias("returned"),
        )
        .withColumn(
            "on_hand", F.sum(expr("supplied + returned - shipped")).over(stock_window)
        )
    )


def find_stockouts(ledger: DataFrame) -> DataFrame:
    """Group consecutive out-of-stock rows from :func:`compute_daily_stock` into stockout periods.

    An ongoing stockout has a null end date.
    """
    stock_window = Window.partitionBy(*_STOCK_KEYS).orderBy("movement_date")
    in_stock = col("on_hand") > 0
    start = F.min("movement_date")
    end = max_by("next_date", "movement_date")
    return (
        ledger.withColumn("stocked_days_so_far", count_if(in_stock).over(stock_window))
        .withColumn("next_date", lead("movement_date").over(stock_window))
        .where(~in_stock)
        .groupBy(*_STOCK_KEYS, "stocked_days_so_far")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            datediff(end, start).alias("days_out"),
            F.min("on_hand").alias("lowest_on_hand"),
            F.sum("shipped").alias("shipped_units"),
        )
        .drop("stocked_days_so_far")
    )


def compute_month_end_stock(
    ledger: DataFrame, prices: DataFrame, report_date: date
) -> DataFrame:
    """Compute closing stock and its list value at each month end before ``report_date``.

    Negative stock is valued at 0. Months without movements are forward-filled.
    """
    stock_window = Window.partitionBy(*_STOCK_KEYS).orderBy("movement_date")
    valid_to = least(lead("movement_date").over(stock_window), lit(report_date))
    month_end_count = months_between(
        month_start(valid_to), month_start("movement_date")
    )
    snapshots = (
        ledger.withColumn("month_ends", month_end_count.cast("int"))
        .where("month_ends > 0")
        .withColumn("months_on", expr("explode(sequence(0, month_ends - 1))"))
        .withColumn("month_end", last_day(add_months("movement_date", "months_on")))
        .select(*_STOCK_KEYS, "month_end", "on_hand")
    )
    return with_catalogue_price(snapshots, prices, "month_end").withColumn(
        "value_cents", expr("greatest(on_hand, 0) * catalogue_cents")
    )


def compute_remaining_fifo_lots(movements: DataFrame, report_date: date) -> DataFrame:
    """Return the supply and return lots with units remaining after FIFO depletion by shipments.

    All shipments sort before the first lot, so a lot's remaining quantity is the running balance
    after that lot, capped at the lot size.
    """
    is_lot = col("kind") != SHIPMENT
    quantity = col("quantity")
    history = movements.where(col("movement_date") < report_date)
    balances = with_running(
        history.select(
            *_STOCK_KEYS,
            "inventory_event_id",
            "moved_at",
            "quantity",
            is_lot.alias("is_lot"),
        ),
        _STOCK_KEYS,
        ["is_lot", "moved_at", "inventory_event_id"],
        balance_before=sum_before(when(col("is_lot"), quantity).otherwise(-quantity)),
    )
    return balances.where("is_lot AND balance_before + quantity > 0").select(
        "inventory_event_id",
        *_STOCK_KEYS,
        day_of("moved_at").alias("received_date"),
        datediff(lit(report_date), day_of("moved_at")).alias("age_days"),
        quantity.alias("lot_units"),
        least(quantity, col("balance_before") + quantity).alias("remaining_units"),
    )


def compute_supplier_metrics(
    suppliers: DataFrame, products: DataFrame, movements: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate deliveries by supplier, and shipments, returns and sales by preferred supplier."""
    product_metrics = (
        products.join(
            _aggregate_product_activity(movements, sales), "product_id", "left"
        )
        .groupBy(col("preferred_supplier_id").alias("supplier_id"))
        .agg(
            count("*").alias("own_products"),
            *[
                F.sum(name).alias(name)
                for name in ("shipped_units", "returned_units", "net_cents")
            ],
        )
    )
    deliveries = (
        movements.where(col("kind") == SUPPLY)
        .groupBy("supplier_id")
        .agg(count("*").alias("deliveries"), F.sum("quantity").alias("delivered_units"))
    )
    supplier_metrics = (
        suppliers.select("supplier_id", "supplier_name")
        .join(product_metrics, "supplier_id", "left")
        .join(deliveries, "supplier_id", "left")
    )
    return supplier_metrics.fillna(0).select(
        "supplier_id",
        "supplier_name",
        "own_products",
        "deliveries",
        "delivered_units",
        "shipped_units",
        "returned_units",
        safe_divide("returned_units", "shipped_units").alias("return_rate"),
        "net_cents",
    )


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily ledger of movements and closing stock per product and warehouse."""
    return compute_daily_stock(
        get_stock_movements(load_report_inputs(spark, data_dir).source)
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stockout periods and their peak backlog per product and warehouse."""
    return find_stockouts(stock_ledger(spark, data_dir))


def stock_month_end(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build month-end stock snapshots per product and warehouse, valued at that day's list price."""
    prices = get_price_points(load_report_inputs(spark, data_dir).source.read(PRODUCT))
    return compute_month_end_stock(stock_ledger(spark, data_dir), prices, report_date)


def stock_ageing(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report the age of received lots that are still in stock, to guide markdowns."""
    return compute_remaining_fifo_lots(
        get_stock_movements(load_report_inputs(spark, data_dir).source), report_date
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's deliveries, and the sales and warehouse returns of its products."""
    inputs = load_report_inputs(spark, data_dir)
    return compute_supplier_metrics(
        inputs.source.current(SUPPLIER),
        inputs.products(),
        get_stock_movements(inputs.source),
        inputs.anonymous_sales(),
    )


def _aggregate_product_activity(movements: DataFrame, sales: DataFrame) -> DataFrame:
    return (
        union_all([movements, sales.select("product_id", "amount_cents")])
        .groupBy("product_id")
        .agg(
            _sum_units(SHIPMENT).alias("shipped_units"),
            _sum_units(RETURN).alias("returned_units"),
            total("amount_cents").alias("net_cents"),
        )
    )


def _sum_units(movement_type: str) -> Column:
    return total("quantity", col("kind") == movement_type)
