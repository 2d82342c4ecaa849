"""Web order fulfilment: shipping cost allocation and order-to-shipment lag."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from starloom.analytics.inputs import load_report_inputs
from starloom.analytics.inventory import SHIPMENT, get_stock_movements
from starloom.functions.numbers import widen_integer
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.operators.ordered import (
    MAX_ROWS_PER_WINDOW,
    count_before,
    last_before,
    split_by_group_size,
    with_running,
)
from starloom.plans.sale_lines import web_sales
from starloom.runtime.scratch import materialize


class _WindowedOrderStrategy:
    """Computes per-order totals and ranks with window functions that share one shuffle."""

    def with_totals(self, lines: DataFrame, **totals: Column) -> DataFrame:
        order_window = Window.partitionBy("order_id")
        return lines.withColumns(
            {name: expr.over(order_window) for name, expr in totals.items()}
        )

    def with_lines_before(
        self, lines: DataFrame, order_by: list[Column | str]
    ) -> DataFrame:
        row_num = row_number().over(Window.partitionBy("order_id").orderBy(*order_by))
        return lines.withColumn("lines_before", row_num - 1)


class _DistributedOrderStrategy:
    """Computes totals and ranks for orders of any size with partial aggregates and range buckets."""

    def with_totals(self, lines: DataFrame, **totals: Column) -> DataFrame:
        lines = materialize(lines)
        agg_exprs = [expr.alias(name) for name, expr in totals.items()]
        return lookup(
            lines, lines.groupBy("order_id").agg(*agg_exprs), "order_id", "inner"
        )

    def with_lines_before(
        self, lines: DataFrame, order_by: list[Column | str]
    ) -> DataFrame:
        return with_running(lines, ["order_id"], order_by, lines_before=count_before())


def allocate_shipping_costs(
    web_lines: DataFrame, max_lines: int = MAX_ROWS_PER_WINDOW
) -> DataFrame:
    """Allocate each order's shipping cost to its lines pro rata by amount, exact to the cent.

    Shares are rounded down, and leftover cents go to the lines with the largest remainders. If no
    line has a positive amount, all lines are weighted equally.
    """
    lines = web_lines.selectExpr(
        "sale_id",
        "order_id",
        "amount_cents",
        "greatest(shipping_cost_cents, 0) AS cost",
    )
    regular_lines, skewed_lines = split_by_group_size(lines, ["order_id"], max_lines)
    allocated = _allocate_by_largest_remainder(regular_lines, _WindowedOrderStrategy())
    if skewed_lines is None:
        return allocated
    return allocated.unionByName(
        _allocate_by_largest_remainder(skewed_lines, _DistributedOrderStrategy())
    )


def match_shipments(
    web_lines: DataFrame, movements: DataFrame, max_lag: timedelta
) -> DataFrame:
    """As-of join each web order line to the next shipment for the same product and customer.

    Lines and shipments are unioned and sorted by descending time per product and customer. Each
    line takes the closest preceding shipment in that ordering, so the join never fans out.
    """
    join_keys = ["product_id", "customer_id"]
    lines = web_lines.selectExpr(
        *join_keys, "ordered_at AS time", "sale_id", "order_id"
    )
    shipments = movements.where(
        f"kind = '{SHIPMENT}' AND customer_id IS NOT NULL"
    ).selectExpr(
        *join_keys,
        "moved_at AS time",
        "struct(inventory_event_id, warehouse_id, moved_at) AS own",
    )
    events = with_running(
        union_all([lines, shipments]),
        join_keys,
        [desc("time"), desc_nulls_last("own.inventory_event_id"), "sale_id"],
        shipment=last_before(col("own")),
    )
    lag = col("shipment.moved_at") - col("time")
    within_max_lag = lag <= lit(max_lag)
    return events.where("sale_id IS NOT NULL").select(
        "sale_id",
        "order_id",
        col("time").alias("ordered_at"),
        when(within_max_lag, col("shipment.inventory_event_id")).alias(
            "inventory_event_id"
        ),
        when(within_max_lag, col("shipment.warehouse_id")).alias("warehouse_id"),
        when(within_max_lag, lag.cast("long")).alias("lag_seconds"),
    )


def shipping_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each web order's shipping cost to the order line grain."""
    return allocate_shipping_costs(
        web_sales(load_report_inputs(spark, data_dir).source)
    )


def order_shipment_lag(
    spark: SparkSession, data_dir: str, *, max_days: int = 14
) -> DataFrame:
    """Match web order lines to shipments, which have no order ID, and report the time to ship."""
    source = load_report_inputs(spark, data_dir).source
    return match_shipments(
        web_sales(source), get_stock_movements(source), timedelta(days=max_days)
    )


def _allocate_by_largest_remainder(
    lines: DataFrame, strategy: _WindowedOrderStrategy | _DistributedOrderStrategy
) -> DataFrame:
    totals = strategy.with_totals(
        lines, paid=F.sum(F.expr("greatest(amount_cents, 0)")), line_count=count("*")
    )
    weighted_cost = widen_integer("cost") * F.expr(
        "if(paid > 0, greatest(amount_cents, 0), 1)"
    )
    shares = totals.withColumns(
        {
            "weighted_cost": weighted_cost,
            "all_weights": F.expr("if(paid > 0, paid, line_count)"),
        }
    ).selectExpr(
        *lines.columns,
        "weighted_cost div all_weights AS share",
        "bigint(weighted_cost % all_weights) AS remainder",
    )
    ranked = strategy.with_lines_before(
        strategy.with_totals(shares, shared=F.sum("share")),
        [desc("remainder"), "sale_id"],
    )
    shipping_expr = "share + int(lines_before < cost - shared) AS shipping_cents"
    return ranked.selectExpr("sale_id", "order_id", "amount_cents", shipping_expr)
