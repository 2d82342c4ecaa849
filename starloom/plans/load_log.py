"""Load the star schema from staged data only, logging row change counts per batch and table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from starloom.model.tables import LONG, TEXT, StoredTable, columns
from starloom.operators.frames import literal_frame
from starloom.plans.cycle import get_runnable_batches, stage_all_systems
from starloom.plans.loading import IncrementalLoad
from starloom.plans.star_schema import StarSchema
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse

LOAD_LOG = StoredTable(
    "load_log",
    columns(
        batch_id=LONG,
        table_name=TEXT,
        inserted_rows=LONG,
        changed_rows=LONG,
        removed_rows=LONG,
        total_rows=LONG,
    ),
    key=("batch_id", "table_name"),
)


def load_staged(warehouse: Warehouse, last_batch_id: int | None = None) -> DataFrame:
    """Apply runnable staged batches one by one through ``last_batch_id`` and return the load log.

    No source is read and staged data is not modified. Batches already applied by another job are
    skipped. Table versions are recorded before each batch, so its log entries still cover the
    whole batch after an interruption.
    """
    star = StarSchema(warehouse)
    stage = warehouse.stage
    log = warehouse.table(LOAD_LOG)
    star.load_staged([])
    for batch_id in get_runnable_batches(stage):
        if last_batch_id is not None and batch_id > last_batch_id:
            break
        if log.head().notes.get("begun") != batch_id:
            if not any(load.pending(stage, [batch_id]) for load in star.loads):
                continue
            log.note(
                begun=batch_id, before=[load.table.head().number for load in star.loads]
            )
        star.load(stage, [batch_id])

        metadata = log.head().notes
        last_sizes = metadata.get("sizes", [(0, 0)] * len(star.loads))
        states = zip(star.loads, metadata["before"], last_sizes, strict=True)
        entries = run_in_parallel(
            warehouse.spark, *[partial(_build_log_entry, batch_id, *s) for s in states]
        )
        totals = (entry["total_rows"] for entry in entries)
        sizes = list(
            zip((load.table.head().number for load in star.loads), totals, strict=True)
        )
        log_rows = literal_frame(warehouse.spark, entries, LOAD_LOG.schema)
        log.upsert(log_rows, [batch_id], notes={"begun": None, "sizes": sizes})
    star.check_keys()
    return log.read()


def transform_load_staged(
    spark: SparkSession,
    data_dir: str,
    *,
    last_batch_id: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the star schema from staged data, batch by batch, and return the load log.

    If ``data_dir`` contains a warehouse, its staged data is loaded as is. If it contains source
    tables, they are staged first.
    """
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists():
        warehouse = Warehouse(spark, warehouse_dir)
        stage_all_systems(ParquetSource(spark, data_dir), warehouse)
    return load_staged(warehouse, last_batch_id)


def _build_log_entry(
    batch_id: int, load: IncrementalLoad, before: int, last_size: tuple[int, int]
) -> dict:
    """Build a log entry by comparing rows written since version ``before`` with those they replaced.

    ``last_size`` is the table version and row count of the previous entry. The table is recounted
    only if another job has modified it since.
    """
    table = load.table
    base_version = load.table.version(before)
    written = table.written_since(before)
    old, new = (
        load.visible(df).select(*table.key, struct("*").alias(name))
        for name, df in (
            ("old", table.read_matching(written, version=base_version)),
            ("new", written),
        )
    )
    counts = old.join(new, table.key, "full").selectExpr(
        "count_if(old IS NULL) AS inserted_rows",
        "count_if(old <> new) AS changed_rows",
        "count_if(new IS NULL) AS removed_rows",
    )
    entry, (last_version, total_rows) = counts.first(), last_size
    if list(table.version(last_version).layers) != list(base_version.layers):
        total_rows = load.visible(table.read(base_version)).count()
    total_rows += entry.inserted_rows - entry.removed_rows
    name = table.declaration.name
    return dict(
        entry.asDict(), batch_id=batch_id, table_name=name, total_rows=total_rows
    )
