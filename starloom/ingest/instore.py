"""Daily extract of the in-store database, validated against a manifest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from starloom.model.operational import INSTORE_TABLES
from starloom.model.tables import LONG, TEXT, TIMESTAMP, StoredTable, columns
from starloom.operators.frames import literal_frame, union_all
from starloom.operators.joins import semi_join_with_pruning
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.base import RowCounts, Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.batch_store import Delivery, Slot
from starloom.storage.warehouse import Warehouse

MANIFEST = StoredTable(
    "instore_manifest",
    columns(
        source_table=TEXT,
        batch_id=LONG,
        extracted_rows=LONG,
        staged_rows=LONG,
        new_ids=LONG,
        known_ids=LONG,
        max_updated_at=TIMESTAMP,
    ),
    key=("source_table", "batch_id"),
)


class ManifestMismatchError(RuntimeError):
    """Raised when the staged row counts do not match the counts computed from the source."""


class InstoreExtract:
    """Stages stores, locations and point-of-sale lines, dropping exact duplicates.

    A batch is complete once it is recorded in the manifest. This happens only after all three
    tables are staged and their row counts match those computed independently from the source.
    """

    def __init__(self, warehouse: Warehouse):
        self.manifest = warehouse.table(MANIFEST)
        self._spark = warehouse.spark
        self._stage = warehouse.stage

    def run(self, source: Source) -> list[int]:
        """Extract the pending batches and return their ids."""
        pending_batches = self.manifest.pending(source.batch_ids(INSTORE_TABLES))
        if not pending_batches:
            return []
        store = self._stage.of_system("instore")
        dfs_by_table = {
            table: source.read(table, pending_batches).distinct()
            for table in INSTORE_TABLES
        }
        with scratch_scope(self._spark):
            delivery, entries = run_in_parallel(
                self._spark,
                lambda: store.write(dfs_by_table),
                lambda: materialize(self._manifest_entries(source, pending_batches)),
            )
            entries_by_key = {
                (entry.source_table, entry.batch_id): entry
                for entry in entries.collect()
            }
            _check_counts(
                delivery,
                {key: entry.staged_rows for key, entry in entries_by_key.items()},
            )
            store.publish(delivery, [Slot(*key) for key in entries_by_key])
            self.manifest.upsert(entries, pending_batches)
        return pending_batches

    def _manifest_entries(
        self, source: Source, pending_batches: Sequence[int]
    ) -> DataFrame:
        row_versions = source.row_versions(INSTORE_TABLES, pending_batches)
        id_stats = row_versions.groupBy("source_table", "row_id", "batch_id").agg(
            count("*").alias("rows"),
            count_distinct("updated_at").alias("versions"),
            F.max("updated_at").alias("updated_at"),
        )
        first_batch = F.min("batch_id").over(
            Window.partitionBy("source_table", "row_id")
        )
        batch_stats = (
            id_stats.join(
                self._known_ids(source, pending_batches),
                ["source_table", "row_id"],
                "left",
            )
            .withColumn("is_new", isnull("is_known") & (col("batch_id") == first_batch))
            .groupBy("source_table", "batch_id")
            .agg(
                F.sum("rows").alias("extracted_rows"),
                F.sum("versions").alias("staged_rows"),
                count_if("is_new").alias("new_ids"),
                count_if(~col("is_new")).alias("known_ids"),
                F.max("updated_at").alias("max_updated_at"),
            )
        )
        manifest_keys = [
            {"source_table": table.name, "batch_id": batch_id}
            for table in INSTORE_TABLES
            for batch_id in pending_batches
        ]
        keys_df = literal_frame(
            self._spark, manifest_keys, columns(source_table=TEXT, batch_id=LONG)
        )
        return keys_df.join(batch_stats, list(MANIFEST.key), "left").fillna(0)

    def _known_ids(self, source: Source, pending_batches: Sequence[int]) -> DataFrame:
        """Return the row ids in the pending batches that also appear in a completed batch.

        The source database restamps rows on update, so completed batches are read from the stage.
        """
        completed_batches = self.manifest.head().batches
        known_id_dfs = []
        for table in INSTORE_TABLES:
            staged_ids = self._stage.read(table, completed_batches).select(table.key)
            if completed_batches:
                incoming_ids = materialize(
                    source.read(table, pending_batches).select(table.key)
                )
                staged_ids = semi_join_with_pruning(staged_ids, incoming_ids, table.key)
            known_id_dfs.append(
                staged_ids.toDF("row_id").withColumn("source_table", lit(table.name))
            )
        return union_all(known_id_dfs).distinct().withColumn("is_known", lit(True))


def ingest_instore_extract(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage pending batches from the in-store database and return the full manifest."""
    job = InstoreExtract(Warehouse(spark, warehouse_dir))
    job.run(ParquetSource(spark, data_dir))
    return job.manifest.read()


def _check_counts(delivery: Delivery, manifest_counts: RowCounts) -> None:
    expected = {
        key: row_count for key, row_count in manifest_counts.items() if row_count
    }
    if delivery.row_counts != expected:
        raise ManifestMismatchError(
            f"staged {delivery.row_counts} rows, expected {expected}"
        )
