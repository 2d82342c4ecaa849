"""Backfill the warehouse when a previously applied customer batch is redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from starloom.ingest.extract import find_changed_batches, extract
from starloom.model.operational import CUSTOMER
from starloom.model.star import CUSTOMER_DIM
from starloom.model.tables import SourceTable
from starloom.operators.frames import union_all
from starloom.plans.customer_dimension import CustomerDimension
from starloom.plans.customer_rules import CUSTOMER_TABLES, get_referenced_customers
from starloom.plans.sales_fact import SalesFact
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse


class Backfill:
    """Replaces a batch's customers and addresses, then repairs the dimension and fact tables.

    Only customers and loyalty cards referenced by changed rows are recomputed. The starting state
    is first saved in the dimension's metadata. All later steps are idempotent, so the next run can
    resume an interrupted backfill.
    """

    def __init__(self, warehouse: Warehouse):
        self.dimension = CustomerDimension(warehouse)
        self.fact = SalesFact(warehouse)
        self._stage = warehouse.stage
        self._store = warehouse.stage.of_system(CUSTOMER.system)

    def run(self, source: Source, batch_id: int) -> bool:
        """Reprocess the batch from current source data and return whether a repair was needed."""
        table = self.dimension.table
        was_interrupted = self._last().get("is_open", False)
        if was_interrupted:
            self._finish(source)
        if not any(
            find_changed_batches(source, self._stage, t, [batch_id])
            for t in CUSTOMER_TABLES
        ):
            return was_interrupted
        applied_batches = {*table.head().batches, batch_id}
        earlier_batches = {
            batch for batch in source.batch_ids(CUSTOMER_TABLES) if batch < batch_id
        }
        if earlier_batches - applied_batches or applied_batches - {
            *self._stage.batch_ids(CUSTOMER_TABLES),
            batch_id,
        }:
            raise LookupError(
                "a backfill needs the other batches up to it applied and staged"
            )
        start_state = {
            "version": table.head().number,
            "stage": self._store.last_commit(),
        }
        table.note(backfill={"batch_id": batch_id, "is_open": True, **start_state})
        self._finish(source)
        return True

    def outcomes(self) -> DataFrame:
        """Return the dimension with each row's last backfill ``outcome`` and ``sale_lines`` count."""
        table = self.dimension.table
        row_struct = struct(*CUSTOMER_DIM.schema.names)
        previous_snapshot = table.read(
            table.version(self._last().get("version", table.head().number))
        )
        outcome = (
            when(isnull("before"), "inserted")
            .when(col("before") == row_struct, "unchanged")
            .otherwise("repaired")
        )
        sale_counts = (
            self.fact.read().groupBy(col("customer_sk").alias("surrogate_key")).count()
        )
        return (
            table.read()
            .join(
                previous_snapshot.select("surrogate_key", row_struct.alias("before")),
                "surrogate_key",
                "left",
            )
            .join(sale_counts, "surrogate_key", "left")
            .withColumns({"outcome": outcome, "sale_lines": coalesce("count", lit(0))})
            .drop("before", "count")
        )

    def _last(self) -> dict:
        return self.dimension.table.head().notes.get("backfill", {})

    def _finish(self, source: Source) -> None:
        state = self._last()
        batch_ids = [batch_id := state["batch_id"]]
        extract(source, self._stage, CUSTOMER_TABLES, batch_ids)
        with scratch_scope(source.spark):
            customers, addresses = (
                self._differences(table, state) for table in CUSTOMER_TABLES
            )
            customer_keys = get_referenced_customers(customers, addresses).select(
                "customer_key"
            )
            self.dimension.repair(self._stage, batch_id, customer_keys)
            if self.fact.table.exists():
                self._repair_fact(source, batch_id, customers)
        late_rows = self._stage.late_rows(CUSTOMER.system)
        if late_rows.parts(CUSTOMER_TABLES, batch_ids):
            late_rows.replace(
                {t: late_rows.read(t, []) for t in CUSTOMER_TABLES}, batch_ids
            )
        self.dimension.table.note(backfill={**state, "is_open": False})

    def _differences(self, table: SourceTable, state: dict) -> DataFrame:
        """Return the rows added to or removed from the batch since the backfill started."""
        old_rows, new_rows = (
            self._store.read_parts(
                table, self._store.parts([table], [state["batch_id"]], as_of)
            )
            for as_of in (state["stage"], None)
        )
        return materialize(
            old_rows.subtract(new_rows).union(new_rows.subtract(old_rows))
        )

    def _repair_fact(
        self, source: Source, batch_id: int, changed_customers: DataFrame
    ) -> None:
        """Repair loyalty card ownership. The fact load then picks up those changes and new customers."""
        if any(batch >= batch_id for batch in self.fact.table.head().batches):
            for load in (self.fact.cards, self.fact):
                load.count_as_applied(source, batch_id)
            applied_batches = self.fact.cards.table.head().batches
            customers = union_all(
                origin.read(CUSTOMER, applied_batches)
                for origin in (self._stage, source)
            )
            affected_cards = changed_customers.selectExpr(
                "customer_loyalty_number AS loyalty_number"
            )
            self.fact.cards.repair(customers, affected_cards)
        next_batches = self.fact.pending(source)[:1]
        self.fact.load(source, [batch for batch in next_batches if batch == batch_id])


def warehouse_backfill(
    spark: SparkSession, data_dir: str, *, batch_id: int, warehouse_dir: str
) -> DataFrame:
    """Reprocess an applied customer batch, repair the dimension and fact, and report the changes."""
    backfill = Backfill(Warehouse(spark, warehouse_dir))
    backfill.run(ParquetSource(spark, data_dir), batch_id)
    return backfill.outcomes()
