"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.runtime.files import TemporaryFolder
from starloom.runtime.scratch import get_shared_folder

CHUNK_BYTES = 2 * 2**20

# The executor and its Python worker each hold a full Arrow batch off-heap. Spark's default batch
# size is much larger than a chunk needs, so lower it unless the session sets it explicitly.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * 2**20

Columns = Sequence[pa.Array | np.ndarray | list]


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to each chunk of rows, producing columns that match ``schema``."""
    return map_partitions(
        rows, lambda chunks: map(function, chunks), schema, chunk_bytes
    )


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map the chunks of each partition to any number of batches that match ``schema``.

    A chunk has one or more whole rows and about ``chunk_bytes`` of text, excluding its last row.
    """
    arrow_schema = _prepare_arrow_task(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Share one allocator so that Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in function(_iter_chunks(batches, chunk_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to columns that match ``schema``. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(rows, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(function(group)), schema=arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.ones(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _prepare_arrow_task(rows: DataFrame, schema: str) -> pa.Schema:
    spark = rows.sparkSession
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship the package to executors, unless it was loaded from an archive Spark already ships."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    name = f"starloom-{uuid.uuid4().hex}.zip"
    folder.create(name, buffer.getvalue())
    context.addPyFile(folder.qualified_url(name))
