"""Replicas of operational tables that keep the latest row per key using full-row upserts."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from starloom.model.operational import ECOMMERCE_TABLES, ORDER_LINE
from starloom.model.tables import SourceTable, StoredTable
from starloom.operators.changelog import flag_new_keys
from starloom.operators.joins import shuffle_if_large_files
from starloom.plans.loading import IncrementalLoad
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Replica(IncrementalLoad):
    """Source table replica. Unlike in a dimension, nulls overwrite. Keys are never deleted."""

    def __init__(self, warehouse: Warehouse, source_table: SourceTable):
        key = (source_table.key,)
        monotonic_cols = (source_table.key, source_table.inserted_at)
        target = StoredTable(
            f"replica_{source_table.name}", source_table.schema, key, monotonic_cols
        )
        super().__init__(warehouse, target, [source_table])
        self._original = source_table

    def reports(self) -> Sequence[dict]:
        """Return the batch id and the insert and update counts of each applied batch."""
        return self.table.reports()

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        key = self._original.key
        changelog = source.read(self._original, batch_ids)
        existing_keys = self.table.read_matching(changelog).select(
            key, lit(True).alias("is_stored")
        )
        existing_keys = (
            materialize(existing_keys) if self.table.head().layers else existing_keys
        )
        reports = self._count_changes(changelog, existing_keys)
        latest_rows = source.current(self._original, batch_ids)
        updates = latest_rows.join(shuffle_if_large_files(existing_keys), key, "left")
        self.table.upsert(updates, batch_ids, reports, is_new=isnull("is_stored"))
        for report in reports:
            logger.info("%s: %s", self.table.declaration.name, report)

    def _count_changes(
        self, changelog: DataFrame, existing_keys: DataFrame
    ) -> list[dict]:
        key = self._original.key
        is_insert = col("is_new") & isnull("is_stored")
        counts = (
            flag_new_keys(changelog, [key])
            .join(existing_keys, key, "left")
            .groupBy("batch_id")
            .agg(
                count_if(is_insert).alias("inserts"),
                count_if(~is_insert).alias("updates"),
            )
        )
        return [row.asDict() for row in sorted(counts.collect())]


def ecommerce_replica_upsert(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the replicas of the four e-commerce tables and return the order line replica."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replicas = {table: Replica(warehouse, table) for table in ECOMMERCE_TABLES}
    run_in_parallel(
        spark, *[partial(replica.load, source) for replica in replicas.values()]
    )
    return replicas[ORDER_LINE].read()
