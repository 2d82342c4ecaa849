"""Warehouse storage: Parquet folders published through a small commit record.

Every change is written to a new folder and files are never overwritten, so readers still see the
last committed state if a job fails midway.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starloom.model.tables import Table

# A transform applied before rows are written to a table. It must preserve all rows and columns.
RowSanitizer = Callable[[Table, DataFrame], DataFrame]


def unscreened(table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows unchanged (the no-op sanitizer)."""
    return rows


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index to compact from, given the sizes of two or more file sets, oldest first.

    A set is rewritten only once the newer sets add up to at least its size, so each row is
    rewritten a logarithmic number of times and small changes never touch a large set. If no set
    qualifies, the last two are compacted.
    """
    candidates = (
        index
        for index, size in enumerate(sizes[:-1])
        if size <= sum(sizes[index + 1 :])
    )
    return next(candidates, len(sizes) - 2)
