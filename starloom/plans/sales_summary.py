"""Materialized daily summary of the sales fact, maintained incrementally from deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date

from starloom.model.operational import ORDER, ORDER_LINE
from starloom.model.tables import DATE, INT, LONG, TEXT, StoredTable, columns
from starloom.operators.changelog import BASELINE_BATCH_ID, to_baseline_changes
from starloom.operators.frames import conform_to_schema, union_all
from starloom.plans.restatements import SaleVersions
from starloom.plans.sale_lines import STORE_CHANNEL, WEB_CHANNEL
from starloom.plans.sales_fact import SalesFact
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.keyed_table import TableVersion
from starloom.storage.warehouse import Warehouse

_DELTA_COLUMN_BY_TOTAL = {
    "line_count": "line_change",
    "units": "unit_change",
    "net_cents": "cents_change",
}
_NULL_DAY_KEY = -(2**31)

# Key columns cannot be null, so the key uses a day number with a sentinel for null dates.
SALES_SUMMARY = StoredTable(
    "sales_summary",
    columns(
        channel=TEXT,
        day=INT,
        sale_date=DATE,
        line_count=LONG,
        units=LONG,
        net_cents=LONG,
        last_batch_id=LONG,
    ),
    key=("channel", "day"),
)


class SalesSummary:
    """Line count, units and net cents per channel and day, with the last batch that changed them.

    A refresh reads the new batches and only the affected lines and orders from the fact version
    used by the previous refresh. The changed days and the batch ids are committed atomically.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(SALES_SUMMARY)
        self.fact = SalesFact(warehouse)

    def read(self) -> DataFrame:
        """Return the latest committed summary."""
        return self.table.read().drop("day")

    def refresh(
        self, source: Source, batch_ids: Sequence[int] | None = None
    ) -> list[int]:
        """Load the fact, apply its batches that are not yet summarized and return their ids."""
        self.fact.load(source, batch_ids)
        head = self.table.head()
        fact_head = self.fact.table.head()
        pending = [
            b for b in fact_head.batches if not head.batches or b > head.batches[-1]
        ]
        if not pending:
            return []
        with scratch_scope(self.table.spark):
            baseline = self.fact.table.version(head.notes.get("fact", 0))
            deltas = materialize(self._changes(source, pending, baseline))
            daily_groups = union_all(
                [self.table.read_matching(deltas), deltas]
            ).groupBy("channel", "day", "sale_date")
            sums = [F.sum(name).alias(name) for name in _DELTA_COLUMN_BY_TOTAL]
            self.table.upsert(
                daily_groups.agg(*sums, F.max("last_batch_id").alias("last_batch_id")),
                pending,
                remove=col("line_count") == 0,
                notes={"fact": fact_head.number},
            )
        return pending

    def _changes(
        self, source: Source, batch_ids: list[int], baseline: TableVersion
    ) -> DataFrame:
        """Return the batches' restatements as delta rows to add to the summary."""
        new_versions = SaleVersions.of(source, batch_ids)
        versions = [
            union_all(
                [
                    conform_to_schema(to_baseline_changes(existing), incoming.schema),
                    incoming,
                ]
            )
            for existing, incoming in zip(
                self._touched(source, batch_ids, baseline), new_versions, strict=True
            )
        ]
        deltas = SaleVersions(*versions).restatements()
        return deltas.where(col("batch_id") != BASELINE_BATCH_ID).select(
            "channel",
            coalesce(unix_date("sale_date"), lit(_NULL_DAY_KEY)).alias("day"),
            "sale_date",
            *[
                col(delta_col).alias(name)
                for name, delta_col in _DELTA_COLUMN_BY_TOTAL.items()
            ],
            col("batch_id").alias("last_batch_id"),
        )

    def _touched(
        self, source: Source, batch_ids: list[int], baseline: TableVersion
    ) -> SaleVersions:
        """Return the lines and orders affected by the batches, as of fact version ``baseline``."""
        orders, lines = (
            source.read(t, batch_ids).select("order_id") for t in (ORDER, ORDER_LINE)
        )
        matched_lines = self.fact.table.read_matching(orders, ["order_id"], baseline)
        existing = (
            self.fact.corrected_lines(source, batch_ids, baseline)
            .union(matched_lines)
            .distinct()
        )
        existing = materialize(existing) if baseline.layers else existing
        headers = self.fact.orders.table
        order_ids = union_all([orders, lines, existing.select("order_id")])
        return SaleVersions(
            *[
                existing.where(col("channel") == name)
                for name in (STORE_CHANNEL, WEB_CHANNEL)
            ],
            headers.read_matching(
                order_ids, version=headers.version(baseline.notes.get("orders", 0))
            ),
        )


def sales_summary_refresh(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the pending batches into the fact, then refresh and return its daily summary."""
    summary = SalesSummary(Warehouse(spark, warehouse_dir))
    summary.refresh(ParquetSource(spark, data_dir))
    return summary.read()
