"""Base class and shared helpers for incremental loads."""

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.model.tables import SourceTable, StoredTable
from starloom.operators.changelog import to_baseline_changes, coalesce_changes
from starloom.operators.frames import union_all
from starloom.operators.surrogate_keys import (
    get_key_stats,
    generate_surrogate_keys,
    with_surrogate_keys,
)
from starloom.runtime.scratch import scratch_scope
from starloom.sources.base import Source
from starloom.storage.keyed_table import KeyedTable
from starloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class IncrementalLoad(ABC):
    """Base class for incrementally loading a target table from batches of its source tables."""

    def __init__(
        self, warehouse: Warehouse, target: StoredTable, inputs: Sequence[SourceTable]
    ):
        self.spark = warehouse.spark
        self.table = warehouse.table(target)
        self.inputs = tuple(inputs)

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.visible(self.table.read())

    def visible(self, df: DataFrame) -> DataFrame:
        """Return the reader-facing view of the given stored rows."""
        return df

    def pending(
        self, source: Source, batch_ids: Sequence[int] | None = None
    ) -> list[int]:
        """Return the source's unapplied non-empty batches, limited to ``batch_ids`` if given."""
        available_ids = source.batch_ids(self.inputs)
        return self.table.pending(
            b for b in available_ids if batch_ids is None or b in batch_ids
        )

    def load(self, source: Source, batch_ids: Sequence[int] | None = None) -> list[int]:
        """Apply the :meth:`pending` batches and return their ids.

        Each batch is applied only once. Late-arriving rows in an applied batch trigger a warning.
        """
        self.table.create()
        source = source.counted(self.inputs)
        pending = self.pending(source, batch_ids)
        sizes = self._sizes(source)
        applied_sizes = self.table.head().notes.get("batch_sizes", {})
        for batch_id, late_count in (sizes - Counter(applied_sizes)).items():
            if batch_id in applied_sizes:
                name = self.table.declaration.name
                logger.warning(
                    "%s lacks %d rows that came late for batch %s",
                    name,
                    late_count,
                    batch_id,
                )
        if pending or self._is_stale():
            with scratch_scope(self.spark):
                self._apply(source, pending)
            self._note_sizes(source, pending)
        return pending

    def count_as_applied(self, source: Source, batch_id: int) -> None:
        """Mark a batch covered by a repair as applied, recording its current source row count."""
        if batch_id not in self.table.head().batches:
            self.table.commit(self.table.head(), batches=[batch_id])
        self._note_sizes(source, [batch_id])

    def _sizes(self, source: Source) -> Counter[str]:
        sizes = Counter()
        for (_, batch_id), row_count in source.row_counts(self.inputs).items():
            sizes[str(batch_id)] += row_count
        return sizes

    def _note_sizes(self, source: Source, batch_ids: Sequence[int]) -> None:
        """Record each batch's row count at load time in the table metadata."""
        sizes = self._sizes(source)
        recorded_sizes = self.table.head().notes.get("batch_sizes", {})
        if batch_ids:
            self.table.note(
                batch_sizes=recorded_sizes | {str(b): sizes[str(b)] for b in batch_ids}
            )

    def _is_stale(self) -> bool:
        """Return whether the table needs a refresh even though no batch is pending."""
        return False

    @abstractmethod
    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        """Apply and commit the batches, which are in ascending order and not yet applied."""


def merge_dimension_changes(
    dimension: KeyedTable, existing: DataFrame, changelog: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge changes into the existing dimension rows and assign surrogate keys to new members.

    Args:
        dimension: The dimension table, keyed by the member's natural key.
        existing: The dimension rows to update. Must include those of all changed members.
        changelog: The batches' source rows, which determine the order of new surrogate keys.
        changes: One partial dimension row per member and batch, with nulls for unsupplied values.
    """
    (key,) = dimension.key
    new_keys = generate_surrogate_keys(
        changelog, existing, key, after=get_key_stats(dimension.read()).highest_key
    )
    return with_surrogate_keys(
        coalesce_changes(union_all([to_baseline_changes(existing), changes]), key),
        new_keys,
        key,
    )
