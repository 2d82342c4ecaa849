"""Source for operational tables exported as Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.model.tables import Table
from starloom.runtime.files import Folder
from starloom.sources.base import Source, filter_batches

# Prevents a stream that starts with a large backlog from processing it all in one micro-batch.
MAX_MICRO_BATCH_BYTES = 64 * 2**30


class ParquetSource(Source):
    """A folder with one Parquet file or dataset per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self._folder = str(folder).rstrip("/")

    def read(self, table: Table, batch_ids: Sequence[int] | None = None) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(
            f"{self._folder}/{table.name}.parquet"
        )
        return filter_batches(df, batch_ids)

    def read_stream(
        self, table: Table, max_bytes: int = MAX_MICRO_BATCH_BYTES
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        folder = Folder(self.spark, self._folder)
        name = f"{table.name}.parquet"
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        path = folder.url(f"{{{name}}}" if folder.is_file(name) else name)
        reader = self.spark.readStream.schema(table.schema)
        # The default maxFileAge would skip files more than a week older than the newest one.
        return reader.options(
            maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
        ).parquet(path)
