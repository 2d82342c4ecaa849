"""Source for externally written stage files with schema drift between batches."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from starloom.model.tables import TEXT, SourceTable, columns, merge_schemas
from starloom.operators.frames import conform_to_schema, empty_frame, union_all
from starloom.runtime.files import Folder
from starloom.sources.base import Source

_BATCH_FOLDER = re.compile(r"batch_id=(-?\d+)")


class MissingRequiredColumnError(ValueError):
    """Raised when a stage file's key or update timestamp column is missing or contains nulls."""


class SchemaDriftStage(Source):
    """Parquet files in ``<folder>/<table>/batch_id=<n>/``, conformed to the declared schema.

    Each batch's schema is inferred from its file footers, which must agree on column types.
    Columns are matched by name and cast; missing ones are null and extra ones are dropped. Batches
    with the same schema are read in a single scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self._folder = Folder(spark, folder)

    def read(
        self, table: SourceTable, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table and conform it to the declared schema.

        Raises :class:`MissingRequiredColumnError` if a row has no key or update timestamp.
        """
        paths_by_schema = {}
        for path in self._batch_paths(table, batch_ids):
            batch_schema = (
                self.spark.read.option("mergeSchema", True).parquet(path).schema
            )
            paths_by_schema.setdefault(batch_schema, []).append(path)
        if not paths_by_schema:
            return empty_frame(self.spark, table.schema)

        schema_with_path = merge_schemas([table.schema, columns(file_path=TEXT)])
        scans = (
            self.spark.read.schema(batch_schema)
            .option("basePath", self._folder.url(table.name))
            .parquet(*paths)
            .withColumn("file_path", col("_metadata.file_path"))
            for batch_schema, paths in paths_by_schema.items()
        )
        df = union_all(conform_to_schema(scan, schema_with_path) for scan in scans)
        _validate_required_columns(df, table)
        return df.drop("file_path")

    def _batch_paths(
        self, table: SourceTable, batch_ids: Sequence[int] | None
    ) -> list[str]:
        matches = map(_BATCH_FOLDER.fullmatch, self._folder.entries(table.name))
        return [
            self._folder.url(f"{table.name}/{match[0]}")
            for match in matches
            if match and (batch_ids is None or int(match[1]) in batch_ids)
        ]


def _validate_required_columns(df: DataFrame, table: SourceTable) -> None:
    invalid_df = df.where(isnull(table.key) | isnull(table.updated_at))
    (file_path,) = invalid_df.agg(F.min("file_path")).first()
    if file_path:
        raise MissingRequiredColumnError(
            f"{file_path} lacks {table.key} or {table.updated_at}"
        )
