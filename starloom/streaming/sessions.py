"""Sessionization of orders by customer, to combine shipments or detect duplicate submissions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, lit

from starloom.model.operational import ORDER
from starloom.model.tables import LONG, TIMESTAMP, StoredTable, columns
from starloom.operators.joins import lookup
from starloom.operators.sessions import with_session_start
from starloom.plans.sale_lines import standard_orders
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize
from starloom.sources.parquet import ParquetSource
from starloom.storage.keyed_table import KeyedTable
from starloom.storage.warehouse import Warehouse
from starloom.streaming.job import StreamingJob

ORDER_EVENTS = StoredTable(
    "order_events",
    columns(customer_id=LONG, order_id=LONG, ordered_at=TIMESTAMP),
    key=("customer_id", "order_id", "ordered_at"),
    rising=("ordered_at",),
)
ORDER_SESSIONS = StoredTable(
    "order_sessions",
    columns(
        customer_id=LONG,
        first_order_at=TIMESTAMP,
        last_order_at=TIMESTAMP,
        order_count=LONG,
        lowest_order_id=LONG,
    ),
    key=("customer_id", "first_order_at"),
    rising=("last_order_at",),
)


class OrderSessions(StreamingJob):
    """Groups orders into sessions by an inactivity gap, which must not change between runs.

    For each customer, a micro-batch recomputes only the sessions that end at or after that
    customer's earliest incoming event minus the gap. A late event can therefore extend a session
    or merge two sessions. Files older than the earliest affected timestamp are skipped.
    """

    def __init__(self, warehouse: Warehouse, gap: timedelta):
        super().__init__(warehouse, ORDER_SESSIONS.name)
        self._events = warehouse.table(ORDER_EVENTS)
        self._sessions = warehouse.table(ORDER_SESSIONS)
        self._gap = gap

    @staticmethod
    def input(orders_df: DataFrame) -> DataFrame:
        """Build the job's input from a stream of order rows."""
        return standard_orders(orders_df).select(*ORDER_EVENTS.schema.names).dropna()

    def read(self) -> DataFrame:
        """Return the sessions with more than one order, including those still open."""
        return self._sessions.read().where("order_count > 1")

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        if self._sessions.head().progress >= epoch_id:
            return
        batch_df = materialize(batch_df.distinct())
        new_events_df = batch_df.join(
            self._events.read_matching(batch_df), list(ORDER_EVENTS.key), "left_anti"
        )
        _, earliest_df = run_in_parallel(
            self.spark,
            lambda: self._events.upsert(
                new_events_df, progress=epoch_id, is_new=lit(True)
            ),
            lambda: materialize(_min_time_per_customer(batch_df, "ordered_at")),
        )
        lookback_df = earliest_df.withColumn("since", col("since") - lit(self._gap))
        key_cols = list(ORDER_SESSIONS.key)
        reopened_df = materialize(
            _read_since_horizon(self._sessions, "last_order_at", lookback_df).select(
                *key_cols
            )
        )

        horizon_df = materialize(
            _min_time_per_customer(earliest_df.union(reopened_df), "since")
        )
        events_df = _read_since_horizon(self._events, "ordered_at", horizon_df)
        # If a session starts earlier or is merged, its old key gets a null count and is deleted.
        reopened_df = reopened_df.withColumn("old", lit(True))
        updates_df = self._summarized(events_df).join(reopened_df, key_cols, "full")
        self._sessions.upsert(
            updates_df,
            progress=epoch_id,
            remove=isnull("order_count"),
            is_new=isnull("old"),
        )

    def _summarized(self, events_df: DataFrame) -> DataFrame:
        return (
            with_session_start(events_df, "customer_id", "ordered_at", self._gap)
            .groupBy("customer_id", col("session_start").alias("first_order_at"))
            .agg(
                F.max("ordered_at").alias("last_order_at"),
                count_distinct("order_id").alias("order_count"),
                F.min("order_id").alias("lowest_order_id"),
            )
        )


def stream_order_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize the order stream by customer and return the sessions with two or more orders."""
    job = OrderSessions(Warehouse(spark, warehouse_dir), timedelta(minutes=gap_minutes))
    return job.drain(job.input(ParquetSource(spark, data_dir).read_stream(ORDER)))


def _read_since_horizon(
    table: KeyedTable, time_col: str, horizon_df: DataFrame
) -> DataFrame:
    """For each customer in ``horizon_df``, read the rows at or after their ``since`` timestamp."""
    min_since = lit(horizon_df.agg(F.min("since").cast("string")).first()[0]).cast(
        TIMESTAMP
    )

    def filter_by_horizon(df: DataFrame) -> DataFrame:
        recent_df = df.where(col(time_col) >= min_since)
        return lookup(
            recent_df,
            horizon_df,
            "customer_id",
            "left_semi",
            col(time_col) >= col("since"),
        )

    return table.read(keep=filter_by_horizon)


def _min_time_per_customer(df: DataFrame, time_col: str) -> DataFrame:
    return df.groupBy("customer_id").agg(F.min(time_col).alias("since"))
