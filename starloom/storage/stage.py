"""The staging area between the operational systems and the star schema."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.model.operational import SYSTEMS
from starloom.model.tables import SourceTable
from starloom.operators.frames import literal_frame
from starloom.operators.joins import anti_join
from starloom.sources.base import BATCH_SIZES_SCHEMA, RowCounts, Source
from starloom.storage import RowSanitizer, unscreened
from starloom.storage.batch_store import EXTRACT_ORIGIN, BatchStore

logger = logging.getLogger(__name__)


class Stage(Source):
    """The staged batches. Each system has its own store, so systems are staged independently."""

    def __init__(
        self, spark: SparkSession, folder: str, screen: RowSanitizer = unscreened
    ):
        super().__init__(spark)
        make_store = partial(BatchStore, spark, screen=screen)
        self._stores = {name: make_store(f"{folder}/stage/{name}") for name in SYSTEMS}
        self._late_rows = {
            name: make_store(f"{folder}/quarantine/late_{name}") for name in SYSTEMS
        }

    def of_system(self, system: str) -> BatchStore:
        """Return the staging store for an operational system."""
        return self._stores[system]

    def late_rows(self, system: str) -> BatchStore:
        """Return a system's quarantine for rows added or changed after their batch was loaded."""
        return self._late_rows[system]

    def commits(self) -> dict[str, int]:
        """Return the commit number of each system's latest delivery."""
        return {system: store.last_delivery() for system, store in self._stores.items()}

    def quarantine_late_feeds(
        self, since: Mapping[str, int], loaded_through: Mapping[SourceTable, int]
    ) -> None:
        """Copy feed rows added to closed batches after the given commits to :meth:`late_rows`."""
        for table, last_closed in loaded_through.items():
            store, commit = self._stores[table.system], since[table.system]
            previous, current = (
                set(store.parts([table], as_of=number)) for number in (commit, None)
            )
            late_parts = [
                p
                for p in current - previous
                if p.origin != EXTRACT_ORIGIN and p.batch_id <= last_closed
            ]
            if batch_ids := sorted({part.batch_id for part in late_parts}):
                readable = [
                    p
                    for p in previous
                    if p.batch_id in batch_ids and store.has_files([p])
                ]
                previous_df = store.read_parts(table, readable)
                dfs = {
                    table: store.read_parts(table, late_parts).subtract(
                        store.screen(table, previous_df)
                    )
                }
                quarantine = self._late_rows[table.system]
                log_late_rows(
                    quarantine.replace(dfs, batch_ids, origin=f"fed-after-{commit}")
                )

    def read(
        self, table: SourceTable, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read staged rows. A full read of a table that was never staged raises ``LookupError``.

        If an extract and a feed both contain the same row version, the extract takes precedence.
        """
        store = self._stores[table.system]
        if batch_ids is None and not store.knows(table):
            raise LookupError(f"{table.name} has never been staged")
        parts = store.parts([table], batch_ids)
        extract_batches = {
            part.batch_id for part in parts if part.origin == EXTRACT_ORIGIN
        }
        overlap_parts = {
            part
            for part in parts
            if part.origin != EXTRACT_ORIGIN and part.batch_id in extract_batches
        }
        base_parts = [part for part in parts if part not in overlap_parts]
        base_df = store.read_parts(table, base_parts)
        if not overlap_parts:
            return base_df
        overlap_batches = {part.batch_id for part in overlap_parts}
        extract_df = store.read_parts(
            table, [part for part in base_parts if part.batch_id in overlap_batches]
        )
        join_keys = [table.key, "batch_id", table.updated_at]
        feed_df = store.read_parts(table, sorted(overlap_parts))
        return base_df.unionByName(anti_join(feed_df, extract_df, join_keys))

    def row_counts(self, tables: Sequence[SourceTable]) -> RowCounts:
        counts = {}
        for system in {table.system for table in tables}:
            counts.update(self._stores[system].row_counts(tables))
        return counts

    def batch_sizes(self, tables: Sequence[SourceTable]) -> DataFrame:
        sizes = [
            {"source_table": name, "batch_id": batch_id, "row_count": row_count}
            for (name, batch_id), row_count in self.row_counts(tables).items()
        ]
        return literal_frame(self.spark, sizes, BATCH_SIZES_SCHEMA)


def log_late_rows(counts: RowCounts) -> None:
    """Log a warning for each table and batch with quarantined late-arriving rows."""
    for (name, batch_id), row_count in counts.items():
        logger.warning(
            "batch %d is closed: quarantined %d rows of %s", batch_id, row_count, name
        )
