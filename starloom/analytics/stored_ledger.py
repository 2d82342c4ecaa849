"""Persisted stock ledger, refreshed incrementally from staged inventory events of any origin."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, isnull, struct

from starloom.analytics.inventory import compute_daily_stock, get_stock_movements
from starloom.ingest.extract import extract_changed
from starloom.ingest.inventory import ingest_inventory_files
from starloom.model.operational import INVENTORY
from starloom.model.tables import DATE, LONG, StoredTable, columns
from starloom.operators.changelog import first_per_group
from starloom.operators.frames import union_all
from starloom.operators.joins import semi_join_with_pruning
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.base import FrameSource
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse

_STOCK_KEYS = ["product_id", "warehouse_id"]
_MOVEMENT_COLUMNS = ("supplied", "shipped", "returned")

STOCK_LEDGER = StoredTable(
    "stock_ledger",
    columns(
        product_id=LONG,
        warehouse_id=LONG,
        movement_date=DATE,
        supplied=LONG,
        shipped=LONG,
        returned=LONG,
        on_hand=LONG,
    ),
    key=(*_STOCK_KEYS, "movement_date"),
)


class StockLedger:
    """Daily movements and closing stock per product and warehouse.

    Files can arrive out of order or be corrected, so progress is tracked by stage commit rather
    than by batch. For events changed since that commit, a refresh retracts their previous
    quantities and adds their current ones.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(STOCK_LEDGER)
        self._stage = warehouse.stage.of_system(INVENTORY.system)

    def refresh(self) -> None:
        """Update the ledger to the latest stage commit, writing only the days that changed."""
        start_commit = max(self.table.head().progress, 0)
        end_commit = self._stage.last_commit()
        parts = self._stage.changed_parts([INVENTORY], start_commit, end_commit)
        if not parts:
            return
        if not start_commit or not self._stage.has_files(parts):
            self.table.replace(
                _build_ledger(self._staged(end_commit)), progress=end_commit
            )
            return
        with scratch_scope(self.table.spark):
            changed_ids = materialize(
                self._stage.read_parts(INVENTORY, parts).select(INVENTORY.key)
            )
            old_df, new_df = (
                _build_ledger(
                    semi_join_with_pruning(
                        self._staged(commit), changed_ids, INVENTORY.key
                    )
                )
                for commit in (start_commit, end_commit)
            )
            deltas = materialize(
                new_df.union(
                    old_df.withColumns({name: -col(name) for name in _MOVEMENT_COLUMNS})
                )
            )
            self.table.upsert(
                _compute_ledger_updates(
                    self.table.read_matching(deltas, on=_STOCK_KEYS), deltas
                ),
                progress=end_commit,
                remove=greatest(*_MOVEMENT_COLUMNS) == 0,
                is_new=isnull("before"),
            )

    def _staged(self, commit: int) -> DataFrame:
        return self._stage.read_parts(
            INVENTORY, self._stage.parts([INVENTORY], as_of=commit)
        )


def inventory_files_to_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the inventory table and any new CSV files, and return the refreshed stock ledger.

    The CSV files must be under partition directories named ``batch_id=<number>``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    extract_changed(ParquetSource(spark, data_dir), warehouse.stage, [INVENTORY])
    ingest_inventory_files(csv_dir, warehouse)
    ledger = StockLedger(warehouse)
    ledger.refresh()
    return ledger.table.read()


def _build_ledger(events: DataFrame) -> DataFrame:
    """Build a ledger from each event's latest version, breaking ties by highest column values."""
    sort_columns = ["batch_id", INVENTORY.updated_at, *INVENTORY.schema.names]
    latest_events = first_per_group(
        events, [INVENTORY.key], [desc(name) for name in sort_columns]
    )
    return compute_daily_stock(
        get_stock_movements(
            FrameSource(events.sparkSession, {INVENTORY: latest_events})
        )
    )


def _compute_ledger_updates(ledger: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas and return the changed ledger rows, with previous values in ``before``."""
    measures = struct(*_MOVEMENT_COLUMNS, "on_hand")
    stock_window = Window.partitionBy(*_STOCK_KEYS).orderBy("movement_date")
    return (
        union_all([ledger.withColumn("before", measures), deltas])
        .groupBy(*STOCK_LEDGER.key)
        .agg(
            *[F.sum(name).alias(name) for name in _MOVEMENT_COLUMNS],
            F.max("before").alias("before")
        )
        .withColumn(
            "on_hand", F.sum(expr("supplied + returned - shipped")).over(stock_window)
        )
        .where(~measures.eqNullSafe(col("before")))
    )
