"""Streaming aggregates that stay accurate when source rows are corrected or redelivered."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, struct, when, window

from starloom.functions.numbers import total
from starloom.model.operational import ORDER, ORDER_LINE, POS_LINE
from starloom.model.tables import BOOLEAN, DATE, LONG, TIMESTAMP, StoredTable, columns
from starloom.operators.changelog import first_per_group
from starloom.operators.frames import union_all
from starloom.plans.sale_lines import (
    standard_order_lines,
    standard_orders,
    standard_till_lines,
)
from starloom.runtime.scratch import materialize
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse
from starloom.streaming.job import StreamingJob

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"

_VERSION_COLUMNS = {"batch_id": LONG, "updated_at": TIMESTAMP}
_AMOUNT_COLUMNS = {"quantity": LONG, "amount_cents": LONG}

COUNTED_POS_LINES = StoredTable(
    "counted_till_lines",
    columns(
        sale_id=LONG,
        **_VERSION_COLUMNS,
        store_id=LONG,
        sale_date=DATE,
        is_return=BOOLEAN,
        **_AMOUNT_COLUMNS,
    ),
    key=("sale_id",),
    rising=("sale_id",),
)
STORE_DAY_TOTALS = StoredTable(
    "store_day_totals",
    columns(
        store_id=LONG,
        sale_date=DATE,
        line_count=LONG,
        return_count=LONG,
        units=LONG,
        net_cents=LONG,
    ),
    key=("store_id", "sale_date"),
)

COUNTED_ORDER_LINES = StoredTable(
    "counted_order_lines",
    columns(sale_id=LONG, **_VERSION_COLUMNS, order_id=LONG, **_AMOUNT_COLUMNS),
    key=("sale_id",),
    rising=("sale_id",),
)
# The version columns come first, so max() over the struct returns the latest order header.
_HEADER_SCHEMA = columns(
    **_VERSION_COLUMNS, is_cancelled=BOOLEAN, customer_id=LONG, ordered_at=TIMESTAMP
)
ORDER_TOTALS = StoredTable(
    "order_totals",
    columns(
        order_id=LONG,
        header=_HEADER_SCHEMA,
        line_count=LONG,
        units=LONG,
        amount_cents=LONG,
    ),
    key=("order_id",),
    rising=("order_id",),
)

COUNTED_ORDERS = StoredTable(
    "counted_orders",
    columns(order_id=LONG, ordered_at=TIMESTAMP, is_cancelled=BOOLEAN),
    key=("order_id", "ordered_at"),
    rising=("order_id",),
)
ORDER_WINDOWS = StoredTable(
    "order_windows",
    columns(
        window_start=TIMESTAMP, window_end=TIMESTAMP, orders=LONG, ever_cancelled=LONG
    ),
    key=("window_start", "window_end"),
)


class RetractableAggregation(StreamingJob):
    """Aggregates items, counting only the version of each with the highest ``precedence_cols``.

    Each micro-batch adds the new current versions and retracts the ones they supersede. Only the
    affected totals are written. Totals are committed before items, so a retried micro-batch
    either computes the same deltas or finds its totals already committed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        items_table: StoredTable,
        totals_table: StoredTable,
        precedence_cols: Sequence[str],
    ):
        super().__init__(warehouse, totals_table.name)
        self._items = warehouse.table(items_table)
        self._totals = warehouse.table(totals_table)
        self._precedence = list(precedence_cols)

    def read(self) -> DataFrame:
        return self._totals.read()

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        if self._items.head().progress >= epoch_id:
            return
        current_df = materialize(self._winners(batch_df))
        if self._totals.head().progress < epoch_id:
            additions_df = current_df.drop("displaced").withColumn("sign", lit(1))
            superseded_df = current_df.where("displaced IS NOT NULL").select(
                "displaced.*"
            )
            retractions_df = superseded_df.withColumn("sign", lit(-1))
            deltas_df = self._changes(
                additions_df.unionByName(retractions_df), batch_df
            )
            stored_df = self._totals.read_matching(deltas_df).withColumn(
                "is_stored", lit(True)
            )
            merged_df = (
                union_all([stored_df, deltas_df])
                .groupBy(*self._totals.key)
                .agg(*self._measures(), F.max("is_stored").alias("is_stored"))
            )
            self._totals.upsert(
                merged_df,
                progress=epoch_id,
                remove=self._is_void(),
                is_new=isnull("is_stored"),
            )
        self._items.upsert(current_df, progress=epoch_id, is_new=isnull("displaced"))

    @abstractmethod
    def _changes(self, items_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return deltas for the totals table, given items with a ``sign`` and their micro-batch."""

    @abstractmethod
    def _is_void(self) -> Column:
        """Return a predicate matching totals that are empty and should be deleted."""

    def _measures(self) -> list[Column]:
        """Return aggregate expressions for the non-key columns: sum for longs, max otherwise."""
        return [
            (total if field.dataType == LONG else F.max)(field.name).alias(field.name)
            for field in self._totals.declaration.schema
            if field.name not in self._totals.key
        ]

    def _winners(self, batch_df: DataFrame) -> DataFrame:
        """Return the new current versions, with any superseded stored version in ``displaced``."""
        key_cols = self._items.key
        column_names = self._items.declaration.schema.names
        incoming_df = batch_df.select(*column_names).dropna(subset=key_cols)
        stored_df = self._items.read_matching(incoming_df).select(
            *key_cols, struct("*").alias("displaced")
        )
        stored_precedence = struct(*[f"displaced.{name}" for name in self._precedence])
        return (
            first_per_group(
                incoming_df, key_cols, [desc(name) for name in self._precedence]
            )
            .join(stored_df, key_cols, "left")
            .where(
                isnull("displaced") | (struct(*self._precedence) > stored_precedence)
            )
        )


class StoreDayTotals(RetractableAggregation):
    """Aggregates line count, return count, units and net cents per store and day."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse, COUNTED_POS_LINES, STORE_DAY_TOTALS, _VERSION_COLUMNS
        )

    @staticmethod
    def input(pos_lines_df: DataFrame) -> DataFrame:
        """Build the job's input from a stream of point-of-sale (POS) lines."""
        return standard_till_lines(pos_lines_df).select(*COUNTED_POS_LINES.schema.names)

    def _changes(self, items_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return items_df.where(
            "store_id IS NOT NULL AND sale_date IS NOT NULL"
        ).selectExpr(
            "store_id",
            "sale_date",
            "sign AS line_count",
            "sign * int(is_return) AS return_count",
            "sign * quantity AS units",
            "sign * amount_cents AS net_cents",
        )

    def _is_void(self) -> Column:
        return col("line_count") == 0


class OrderTotals(RetractableAggregation):
    """Tracks each web order's status and totals, whether its header or its lines arrive first."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, COUNTED_ORDER_LINES, ORDER_TOTALS, _VERSION_COLUMNS)

    @staticmethod
    def input(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Build the job's input from the order and order line streams."""
        header = struct(*_HEADER_SCHEMA.names).alias("header")
        return union_all(
            [
                standard_order_lines(lines_df).select(
                    *COUNTED_ORDER_LINES.schema.names
                ),
                standard_orders(orders_df).select("order_id", header),
            ]
        )

    def read(self) -> DataFrame:
        status = (
            when(isnull("header"), "waiting")
            .when(col("header.is_cancelled"), "cancelled")
            .otherwise("placed")
        )
        return self._totals.read().select(
            "order_id",
            status.alias("status"),
            "header.customer_id",
            "header.ordered_at",
            "line_count",
            "units",
            "amount_cents",
        )

    def _changes(self, items_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        line_deltas_df = items_df.where("order_id IS NOT NULL").selectExpr(
            "order_id",
            "sign AS line_count",
            "sign * quantity AS units",
            "sign * amount_cents AS amount_cents",
        )
        return union_all(
            [
                line_deltas_df,
                batch_df.where("header IS NOT NULL").select("order_id", "header"),
            ]
        )

    def _is_void(self) -> Column:
        return expr("header IS NULL AND line_count = 0")


class OrderVolume(RetractableAggregation):
    """Counts orders per sliding event-time window, and how many of them were ever cancelled."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, COUNTED_ORDERS, ORDER_WINDOWS, ["is_cancelled"])

    @staticmethod
    def input(orders_df: DataFrame) -> DataFrame:
        """Build the job's input from a stream of order rows."""
        return standard_orders(orders_df).select(*COUNTED_ORDERS.schema.names)

    def _changes(self, items_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        windowed_df = items_df.withColumn(
            "window", window("ordered_at", WINDOW_LENGTH, WINDOW_SLIDE)
        )
        return windowed_df.selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "sign AS orders",
            "sign * int(is_cancelled) AS ever_cancelled",
        )

    def _is_void(self) -> Column:
        return col("orders") == 0


def stream_store_daily_sales(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return daily store totals from the stream of POS extracts and corrections."""
    job = StoreDayTotals(Warehouse(spark, warehouse_dir))
    return job.drain(job.input(ParquetSource(spark, data_dir).read_stream(POS_LINE)))


def stream_web_sales(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return web order totals from the order and order line streams."""
    source = ParquetSource(spark, data_dir)
    job = OrderTotals(Warehouse(spark, warehouse_dir))
    return job.drain(
        job.input(source.read_stream(ORDER), source.read_stream(ORDER_LINE))
    )


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Count web orders per sliding one-hour window without double-counting updates or redeliveries."""
    job = OrderVolume(Warehouse(spark, warehouse_dir))
    return job.drain(job.input(ParquetSource(spark, data_dir).read_stream(ORDER)))
