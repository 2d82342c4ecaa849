"""Extract raw batches of changed rows from a source into the staging area."""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, xxhash64

from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.tables import SourceTable
from starloom.operators.frames import union_all
from starloom.sources.base import RowCounts, Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.batch_store import EXTRACT_ORIGIN, Slot
from starloom.storage.stage import Stage, log_late_rows
from starloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def extract(
    source: Source,
    stage: Stage,
    tables: Sequence[SourceTable],
    batch_ids: Sequence[int],
) -> RowCounts:
    """Stage the given batches, overwriting earlier extracts, and return the staged row counts.

    Each table is scanned once with no shuffle, regardless of the number of batches.
    """
    return _extract(
        source, stage, dict.fromkeys(tables, batch_ids) if batch_ids else {}
    )


def extract_changed(
    source: Source,
    stage: Stage,
    tables: Sequence[SourceTable],
    loaded_through: Mapping[SourceTable, int] | None = None,
) -> RowCounts:
    """Stage each table's batches that are new or have changed since they were last extracted.

    Batches up to and including ``loaded_through`` are closed: they have already been loaded, so
    their staged data is left unchanged and new or updated rows go to :meth:`Stage.late_rows`.
    """
    source_markers = source.batch_marks(tables)
    batches_by_table = {}
    for table in tables:
        staged_markers = stage.of_system(table.system).marks()
        known_batches = {
            *(b for _, b in source_markers),
            *(s.batch_id for s in staged_markers if s.origin == EXTRACT_ORIGIN),
        }
        new_batches = [
            batch_id
            for batch_id in known_batches
            if Slot(table.name, batch_id) not in staged_markers
        ]
        last_closed = (loaded_through or {}).get(table, -math.inf)
        if batch_ids := sorted(
            [
                *new_batches,
                *_reconcile_extracts(source, stage, table, source_markers, last_closed),
            ]
        ):
            batches_by_table[table] = batch_ids
    return _extract(source, stage, batches_by_table)


def quarantine_late_rows(
    source: Source,
    stage: Stage,
    tables: Sequence[SourceTable],
    applied_batches: Sequence[int],
) -> None:
    """Quarantine late-arriving rows for already applied batches in :meth:`Stage.late_rows`."""
    if applied_batches:
        source_markers = source.batch_marks(tables)
        for table in tables:
            _reconcile_extracts(
                source, stage, table, source_markers, max(applied_batches)
            )


def find_changed_batches(
    source: Source, stage: Stage, table: SourceTable, batch_ids: Sequence[int]
) -> list[int]:
    """Return the batch ids whose distinct rows differ between the source and the staged extract."""
    if not batch_ids:
        return []
    column_names = table.schema.names
    row_hash = xxhash64(*column_names, *map(isnull, column_names))
    hashes = union_all(
        df.select("batch_id", row_hash.alias("row"), lit(side).alias("n"))
        for side, df in enumerate(
            _read_source_and_staged_rows(source, stage, table, batch_ids)
        )
    )
    comparison_df = hashes.groupBy("batch_id", "row").agg(
        expr("min(n) = max(n) AS alone")
    )
    return sorted(
        b
        for (b,) in comparison_df.where("alone").select("batch_id").distinct().collect()
    )


def extract_stage_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_id: int | None = None,
    tables: Sequence[SourceTable] = (CUSTOMER, ADDRESS),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Stage one batch (the lowest batch id by default) and return its staged rows."""
    source = ParquetSource(spark, data_dir)
    stage = Warehouse(spark, warehouse_dir).stage
    batch_ids = source.batch_ids(tables)[:1] if batch_id is None else [batch_id]
    extract(source, stage, tables, batch_ids)
    staged_df = union_all(
        stage.read(table, batch_ids).select(lit(table.name).alias("source_table"), "*")
        for table in tables
    )
    return staged_df.select(
        *[name for name in staged_df.columns if name != "batch_id"], "batch_id"
    )


def _reconcile_extracts(
    source: Source,
    stage: Stage,
    table: SourceTable,
    source_markers: Mapping[tuple[str, int], str],
    last_closed: float,
) -> list[int]:
    """Reconcile a table's extracts with the source and return the open batches that changed.

    Late rows in closed batches are quarantined. Open batches and the last closed batch are always
    compared row by row. To avoid scanning the full history, an older batch is compared only if its
    change marker differs from the one recorded at the last comparison.
    """
    store = stage.of_system(table.system)
    quarantine = stage.late_rows(table.system)
    staged_markers = {
        s: marker
        for s, marker in store.marks().items()
        if s == Slot(table.name, s.batch_id)
    }
    current_markers = {
        slot: source_markers.get(slot[:2], "empty") for slot in staged_markers
    }
    changed_markers = {
        slot: marker
        for slot, marker in current_markers.items()
        if marker != staged_markers[slot]
    }
    candidate_batches = [
        slot.batch_id
        for slot in staged_markers
        if slot in changed_markers or slot.batch_id >= last_closed
    ]
    changed_batches = find_changed_batches(source, stage, table, candidate_batches)

    if closed_batches := [
        batch_id for batch_id in changed_batches if batch_id <= last_closed
    ]:
        source_df, staged_df = _read_source_and_staged_rows(
            source, stage, table, closed_batches
        )
        log_late_rows(
            quarantine.replace({table: source_df.subtract(staged_df)}, closed_batches)
        )
    store.mark(
        {
            slot: marker
            for slot, marker in changed_markers.items()
            if slot.batch_id <= last_closed
        }
    )
    return [batch_id for batch_id in changed_batches if batch_id > last_closed]


def _read_source_and_staged_rows(
    source: Source, stage: Stage, table: SourceTable, batch_ids: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the source rows that would be staged now and the rows staged by the last extract."""
    store = stage.of_system(table.system)
    parts = [
        part
        for part in store.parts([table], batch_ids)
        if part.origin == EXTRACT_ORIGIN
    ]
    return store.screen(table, source.read(table, batch_ids)), store.read_parts(
        table, parts
    )


def _extract(
    source: Source, stage: Stage, batches_by_table: Mapping[SourceTable, Sequence[int]]
) -> RowCounts:
    counts = {}
    for system in sorted({table.system for table in batches_by_table}):
        tables = [table for table in batches_by_table if table.system == system]
        store = stage.of_system(system)
        delivery = store.write(
            {table: source.read(table, batches_by_table[table]) for table in tables}
        )
        replaced_slots = [
            Slot(table.name, batch_id)
            for table in tables
            for batch_id in batches_by_table[table]
        ]
        store.publish(delivery, replaced_slots)
        counts.update(delivery.row_counts)
    for (table_name, batch_id), row_count in counts.items():
        logger.info("batch %d: staged %d rows of %s", batch_id, row_count, table_name)
    return counts
