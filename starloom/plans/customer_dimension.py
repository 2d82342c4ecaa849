"""Incremental batch loading of the customer dimension."""

import dataclasses
import logging
import math
from collections import Counter
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit

from starloom.ingest.extract import extract, quarantine_late_rows
from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.star import CUSTOMER_DIM, PRIOR_CUSTOMER_DIM
from starloom.model.tables import TEXT, Table, columns, merge_schemas
from starloom.operators.changelog import to_baseline_changes, first_per_group
from starloom.operators.frames import empty_frame, union_all
from starloom.operators.joins import semi_join_with_pruning, anti_join
from starloom.operators.ordered import with_row_number
from starloom.operators.surrogate_keys import (
    KeyStats,
    get_key_stats,
    generate_surrogate_keys,
    with_surrogate_keys,
)
from starloom.plans.customer_rules import (
    CUSTOMER_TABLES,
    get_customer_changes,
    get_referenced_customers,
    rejected_addresses,
    apply_changes_per_batch,
)
from starloom.plans.loading import IncrementalLoad
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.base import RowCounts, Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.keyed_table import TableVersion
from starloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

REJECTED_ADDRESSES = Table(
    "rejected_addresses", merge_schemas([ADDRESS.schema, columns(reason=TEXT)])
)

# Process a backlog this many batches at a time to limit the work lost in a crash.
BATCHES_PER_PASS = 8


@dataclasses.dataclass(frozen=True)
class LoadReport:
    """Row counts for one batch loaded into the dimension."""

    batch_id: int
    customer_rows: int
    address_rows: int
    rejected_addresses: int
    inserted_rows: int
    updated_rows: int
    total_rows: int


class CustomerDimension(IncrementalLoad):
    """Loads the customer dimension, with a table version, report and quarantine for each batch.

    A single Spark plan computes the changed rows for multiple pending batches. The batches are
    then committed in order, so readers never see a partially applied batch.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, CUSTOMER_DIM, CUSTOMER_TABLES)
        self._stage = warehouse.stage
        self._quarantine = warehouse.quarantine(REJECTED_ADDRESSES)

    def adopt(self, prior_dimension: DataFrame) -> None:
        """Initialize the table from a prior dimension, unless the table already exists."""
        if not self.table.exists():
            self.table.replace(prior_dimension)

    def catch_up(
        self,
        source: Source,
        batch_ids: Sequence[int] | None = None,
        batches_per_pass: int = BATCHES_PER_PASS,
    ) -> list[int]:
        """Extract pending batches to staging, load them and return their IDs.

        Late-arriving rows for already applied batches are quarantined in staging.
        """
        self.table.create()
        quarantine_late_rows(
            source, self._stage, self.inputs, self.table.head().batches
        )
        pending_batches = self.pending(source, batch_ids)
        for start in range(0, len(pending_batches), batches_per_pass):
            chunk = pending_batches[start : start + batches_per_pass]
            extract(source, self._stage, self.inputs, chunk)
            self.load(self._stage, chunk)
        return pending_batches

    def revise(self, source: Source, batch_id: int, customer_keys: DataFrame) -> None:
        """Reprocess an applied batch as if it had originally contained the current source data.

        ``customer_keys`` holds the ``customer_key`` of every added or removed row. For the latest
        batch, only those customers are recomputed. Surrogate keys are reassigned for customers first
        seen in this or later batches, unless a :meth:`repair` has frozen their keys.
        """
        head = self.table.head()
        with scratch_scope(self.spark):
            if batch_id <= head.notes.get("repaired_through", -math.inf):
                self.repair(source, batch_id, customer_keys)
            elif batch_id == head.batches[-1] and head.reports:
                self._revise_last_batch(source, materialize(customer_keys.distinct()))
            else:
                self._apply(
                    source, [batch_id, *(b for b in head.batches if b > batch_id)]
                )
        self._note_sizes(
            source, [b for b in self.table.head().batches if b >= batch_id]
        )

    def repair(self, source: Source, batch_id: int, customer_keys: DataFrame) -> None:
        """Recompute the given customers from all applied batches after one batch has changed.

        Existing customers keep their surrogate keys; new ones get the next keys in customer ID order.
        """
        head = self.table.head()
        batch_ids = sorted({*head.batches, batch_id})
        with scratch_scope(self.spark):
            customer_keys = materialize(customer_keys.distinct())
            replayed_rows, _ = self._replay(source, customer_keys, batch_ids)
            existing_keys = self.table.read_matching(customer_keys).groupBy(
                "customer_key"
            )
            existing_keys = existing_keys.agg(
                F.max("surrogate_key").alias("new_surrogate_key")
            )
            new_customers = replayed_rows.select("customer_key").join(
                existing_keys, "customer_key", "left_anti"
            )
            next_key = get_key_stats(self.read()).highest_key + 1
            new_keys = with_row_number(
                new_customers, ["customer_key"], "new_surrogate_key", next_key
            )
            self._restate(
                with_surrogate_keys(
                    replayed_rows, existing_keys.unionByName(new_keys), "customer_key"
                ),
                customer_keys,
                batches=[batch_id] * (batch_id not in head.batches),
                notes={"repaired_through": batch_ids[-1]},
            )
        self._note_sizes(source, [batch_id])

    def rebuild(self, source: Source) -> None:
        """Fully reload the dimension from the source's current rows, treated as a single batch.

        Surrogate keys are regenerated, and the sales fact picks them up on its next load.
        """
        batch_ids = source.batch_ids(self.inputs)
        empty_dimension = empty_frame(self.spark, CUSTOMER_DIM.schema)
        snapshot_batch_id = lit(min(batch_ids, default=0)).cast("long")
        customers = source.current(CUSTOMER).withColumn("batch_id", snapshot_batch_id)
        addresses = source.current(ADDRESS)
        with scratch_scope(self.spark):
            _, dimension_rows = run_in_parallel(
                self.spark,
                lambda: self._quarantine.replace(
                    {
                        REJECTED_ADDRESSES: rejected_addresses(
                            addresses, customers, empty_dimension
                        )
                    },
                    sorted({*batch_ids, *self.table.head().batches}),
                ),
                lambda: compute_dimension_upserts(
                    customers,
                    addresses.withColumn("batch_id", snapshot_batch_id),
                    empty_dimension,
                    highest_key=0,
                ),
            )
            self.table.replace(dimension_rows, batch_ids)

    def read_after_batch(self, batch_id: int) -> DataFrame:
        """Read the dimension snapshot as of the end of the given batch."""
        return self.table.read(self.table.before_batch(batch_id + 1))

    def reports(self) -> list[LoadReport]:
        """Return the load reports, oldest batch first."""
        return [LoadReport(**report) for report in self.table.reports()]

    def quarantined(self) -> DataFrame:
        """Return malformed or orphaned address rows with their rejection reason."""
        return self._quarantine.read(REJECTED_ADDRESSES)

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        version = self.table.before_batch(batch_ids[0])
        customers = source.read(CUSTOMER, batch_ids)
        addresses = source.read(ADDRESS, batch_ids)
        existing_rows, key_stats, staged_counts = run_in_parallel(
            self.spark,
            lambda: self._stored_rows(
                get_referenced_customers(customers, addresses), version
            ),
            lambda: get_key_stats(self.table.read(version)),
            lambda: source.row_counts(self.inputs),
        )
        write_result, rejected_counts = run_in_parallel(
            self.spark,
            lambda: self.table.write_batches(
                compute_dimension_upserts(
                    customers, addresses, existing_rows, key_stats.highest_key
                ),
                batch_ids,
                is_new=col("is_insert"),
            ),
            lambda: self._quarantine.replace(
                {
                    REJECTED_ADDRESSES: rejected_addresses(
                        addresses, customers, existing_rows
                    )
                },
                batch_ids,
            ),
        )
        change_counts = _count_changes(write_result.rows)
        for batch_id in batch_ids:
            report = _build_load_report(
                batch_id, key_stats, {**staged_counts, **rejected_counts}, change_counts
            )
            version = self.table.commit(
                version,
                write_result.layers[batch_id],
                [batch_id],
                [dataclasses.asdict(report)],
                notes={"before_last_batch": key_stats},
                after=self.table.head(),
            )
            key_stats = KeyStats(
                report.total_rows, key_stats.highest_key + report.inserted_rows
            )
            logger.info("customer_dim: %s", report)
        self.table.compact()

    def _revise_last_batch(self, source: Source, customer_keys: DataFrame) -> None:
        """Replay the last batch for the given customers. For others, read only keys and rekeyed rows."""
        head = self.table.head()
        batch_id = head.batches[-1]
        key_stats = KeyStats(*head.notes["before_last_batch"])
        revised_rows, rejected_counts = self._replay(source, customer_keys, [batch_id])

        key_cols = ["customer_key", "surrogate_key"]
        other_rows = anti_join(
            self.table.written_since(head.earlier), customer_keys, "customer_key"
        )
        batch_keys = union_all(
            [other_rows, revised_rows.where(col("batch_id") == batch_id)]
        ).select(*key_cols)
        is_new = isnull("surrogate_key") | (
            col("surrogate_key") > key_stats.highest_key
        )
        new_keys = with_row_number(
            batch_keys.where(is_new),
            ["customer_key"],
            "new_surrogate_key",
            key_stats.highest_key + 1,
        )
        rekeyed_customers = new_keys.where("surrogate_key <> new_surrogate_key").select(
            "customer_key"
        )
        revised_rows = union_all(
            [
                revised_rows,
                self.table.read_matching(rekeyed_customers).drop("surrogate_key"),
            ]
        )

        batch_changes = batch_keys.withColumns(
            {"is_new": is_new, "batch_id": lit(batch_id)}
        )
        change_counts = _count_changes(batch_changes)
        report = _build_load_report(
            batch_id,
            key_stats,
            {**source.row_counts(self.inputs), **rejected_counts},
            change_counts,
        )
        self._restate(
            with_surrogate_keys(
                revised_rows, new_keys.drop("surrogate_key"), "customer_key"
            ),
            customer_keys.union(rekeyed_customers),
            reports=[dataclasses.asdict(report)],
        )

    def _replay(
        self, source: Source, customer_keys: DataFrame, batch_ids: list[int]
    ) -> tuple[DataFrame, RowCounts]:
        """Replay batches for the given customers, starting from their state before the first batch.

        Also rebuilds their quarantined rows. Returns their final rows and the new quarantine counts.
        """
        customer_ids = customer_keys.selectExpr("customer_key AS customer_id")
        customers, addresses = (
            materialize(
                semi_join_with_pruning(
                    source.read(table, batch_ids), customer_ids, "customer_id"
                )
            )
            for table in CUSTOMER_TABLES
        )
        existing_rows = self._stored_rows(
            customer_keys, self.table.before_batch(batch_ids[0])
        )

        null_key_addresses = source.read(ADDRESS, batch_ids).where(
            "customer_id IS NULL"
        )
        existing_rejects = self._quarantine.read(REJECTED_ADDRESSES, batch_ids).dropna(
            subset="customer_id"
        )
        rejects = rejected_addresses(
            addresses.unionByName(null_key_addresses), customers, existing_rows
        )
        rejects = rejects.unionByName(
            anti_join(existing_rejects, customer_ids, "customer_id")
        )

        batch_states = apply_changes_per_batch(
            existing_rows, get_customer_changes(customers, addresses)
        )
        timeline = union_all([to_baseline_changes(existing_rows), batch_states])
        latest_rows = first_per_group(
            timeline, ["customer_key", "surrogate_key"], [desc("batch_id")]
        )
        rejected_counts = self._quarantine.replace(
            {REJECTED_ADDRESSES: rejects}, batch_ids
        )
        return materialize(latest_rows), rejected_counts

    def _restate(
        self,
        replacement_rows: DataFrame,
        customer_keys: DataFrame,
        **commit_metadata: Any,
    ) -> None:
        """Upsert the replacement rows and delete any of the given customers that have none."""
        existing_keys = self.table.read_matching(customer_keys).selectExpr(
            "customer_key", "true AS present"
        )
        self.table.upsert(
            replacement_rows.join(existing_keys.distinct(), "customer_key", "full"),
            remove=isnull("surrogate_key"),
            is_new=isnull("present"),
            **commit_metadata,
        )

    def _stored_rows(
        self, customer_keys: DataFrame, version: TableVersion
    ) -> DataFrame:
        """Read the given customers' existing rows once, for reuse by three downstream steps."""
        existing_rows = self.table.read_matching(customer_keys, version=version)
        return materialize(existing_rows) if version.layers else existing_rows


def compute_dimension_upserts(
    customers: DataFrame,
    addresses: DataFrame,
    existing_rows: DataFrame,
    highest_key: int,
) -> DataFrame:
    """Return the dimension rows inserted or updated by each batch, with their ``batch_id``.

    ``existing_rows`` must include the stored rows of every customer referenced by the batches.
    """
    customer_keys = customers.select(
        col("customer_id").alias("customer_key"), "batch_id"
    )
    new_keys, upserts = run_in_parallel(
        existing_rows.sparkSession,
        lambda: generate_surrogate_keys(
            customer_keys, existing_rows, "customer_key", after=highest_key
        ),
        lambda: apply_changes_per_batch(
            existing_rows, get_customer_changes(customers, addresses)
        ),
    )
    return with_surrogate_keys(upserts, new_keys, "customer_key")


def warehouse_run(
    spark: SparkSession,
    data_dir: str,
    *,
    batches_per_pass: int = BATCHES_PER_PASS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Extract, stage and load every customer batch into an initially empty dimension."""
    dimension = CustomerDimension(Warehouse(spark, warehouse_dir))
    dimension.catch_up(
        ParquetSource(spark, data_dir), batches_per_pass=batches_per_pass
    )
    return dimension.read()


def customer_dim_apply_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_id: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Apply one batch (the lowest ID by default) to the stored or prior customer dimension."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    dimension = CustomerDimension(warehouse)
    batch_ids = (
        source.batch_ids(CUSTOMER_TABLES)[:1] if batch_id is None else [batch_id]
    )
    pending_batches = dimension.table.pending(batch_ids)
    run_in_parallel(
        spark,
        lambda: dimension.adopt(source.read(PRIOR_CUSTOMER_DIM)),
        lambda: extract(source, warehouse.stage, CUSTOMER_TABLES, pending_batches),
    )
    dimension.load(warehouse.stage, pending_batches)
    return dimension.read()


def customer_dim_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_after: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load pending batches into the prior dimension in two runs that share only the warehouse.

    The first run stops after ``stop_after`` batches (half of them by default).
    """
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    batch_ids = source.batch_ids(CUSTOMER_TABLES)
    initial_load = CustomerDimension(warehouse)
    initial_load.adopt(source.read(PRIOR_CUSTOMER_DIM))
    initial_load.catch_up(
        source, batch_ids[: len(batch_ids) // 2 if stop_after is None else stop_after]
    )

    resumed_load = CustomerDimension(Warehouse(spark, warehouse.folder))
    resumed_load.catch_up(source)
    return resumed_load.read()


def customer_dim_full_reload(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from the current source snapshot without replaying batches."""
    dimension = CustomerDimension(Warehouse(spark, warehouse_dir))
    dimension.rebuild(ParquetSource(spark, data_dir))
    return dimension.read()


def _count_changes(changes: DataFrame) -> Counter[tuple[int, bool]]:
    """Count rows by ``batch_id`` and ``is_new``."""
    counts = changes.groupBy("batch_id", "is_new").count().collect()
    return Counter(
        {(batch_id, is_new): row_count for batch_id, is_new, row_count in counts}
    )


def _build_load_report(
    batch_id: int,
    previous_stats: KeyStats,
    row_counts: RowCounts,
    change_counts: Counter,
) -> LoadReport:
    return LoadReport(
        batch_id,
        customer_rows=row_counts.get((CUSTOMER.name, batch_id), 0),
        address_rows=row_counts.get((ADDRESS.name, batch_id), 0),
        rejected_addresses=row_counts.get((REJECTED_ADDRESSES.name, batch_id), 0),
        inserted_rows=change_counts[batch_id, True],
        updated_rows=change_counts[batch_id, False],
        total_rows=previous_stats.row_count + change_counts[batch_id, True],
    )
