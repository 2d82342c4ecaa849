"""The interface through which loads, checks and reports read the operational tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit

from starloom.model.tables import LONG, TEXT, SourceTable, Table, columns
from starloom.operators.changelog import get_current_rows
from starloom.operators.frames import conform_to_schema, empty_frame, union_all

BATCH_SIZES_SCHEMA = columns(source_table=TEXT, batch_id=LONG, row_count=LONG)

# Row counts keyed by (table name, batch id).
RowCounts = dict[tuple[str, int], int]

# Cheap aggregates for detecting inserted, deleted or updated rows in a batch of a table.
BATCH_FINGERPRINT_EXPRS = (
    "COUNT(*) AS n_rows",
    "SUM({key} % 1000003) AS id_sum",
    "MAX({updated_at}) AS latest",
)


class Source(ABC):
    """A set of tables that can be read in full or by batch, always with their declared schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: Table, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given batches."""

    def current(
        self, table: SourceTable, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the current row for each key among the rows returned by :meth:`read`."""
        return get_current_rows(self.read(table, batch_ids), table)

    def up_to(self, last_batch_id: int) -> "Source":
        """Return a view of the source as of ``last_batch_id``, inclusive."""
        return _BatchBoundedSource(self, last_batch_id)

    def row_versions(
        self, tables: Sequence[SourceTable], batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Return each row's version identifiers: source_table, row_id, batch_id, updated_at."""
        return union_all(
            self.read(table, batch_ids).selectExpr(
                f"'{table.name}' AS source_table",
                f"{table.key} AS row_id",
                "batch_id",
                f"{table.updated_at} AS updated_at",
            )
            for table in tables
        )

    def batch_sizes(self, tables: Sequence[Table]) -> DataFrame:
        """Count rows per table and batch. The result follows :data:`BATCH_SIZES_SCHEMA`."""
        df = union_all(
            self.read(table).select(lit(table.name).alias("source_table"), "batch_id")
            for table in tables
        )
        return df.groupBy("source_table", "batch_id").agg(
            F.count("*").alias("row_count")
        )

    def row_counts(self, tables: Sequence[Table]) -> RowCounts:
        """Collect :meth:`batch_sizes` into a dict with one entry per table and non-empty batch."""
        return {
            (name, batch_id): count
            for name, batch_id, count in self.batch_sizes(tables).collect()
        }

    def batch_ids(self, tables: Sequence[Table]) -> list[int]:
        """Return the ids of batches with rows in any of the tables, in ascending order."""
        return sorted({batch_id for _, batch_id in self.row_counts(tables)})

    def batch_marks(self, tables: Sequence[SourceTable]) -> dict[tuple[str, int], str]:
        """Compute :data:`BATCH_FINGERPRINT_EXPRS` per table and batch from keys and timestamps."""
        fingerprint_col = concat_ws(" ", "n_rows", "id_sum", "latest").alias("mark")
        fingerprints_df = union_all(
            self._batch_marks(table).select(
                lit(table.name).alias("name"), "batch_id", fingerprint_col
            )
            for table in tables
        )
        return {
            (name, batch_id): fingerprint
            for name, batch_id, fingerprint in fingerprints_df.collect()
        }

    def counted(self, tables: Sequence[Table]) -> "Source":
        """Return a view of the source that caches the tables' row counts for reuse in a load."""
        return _CachedCountsSource(self, tables)

    def _batch_marks(self, table: SourceTable) -> DataFrame:
        agg_exprs = [
            expr(template.format(**vars(table))) for template in BATCH_FINGERPRINT_EXPRS
        ]
        return self.read(table).groupBy("batch_id").agg(*agg_exprs)


class FrameSource(Source):
    """A source backed by DataFrames (catalog tables, a micro-batch). Other tables read as empty."""

    def __init__(self, spark: SparkSession, dfs_by_table: Mapping[Table, DataFrame]):
        super().__init__(spark)
        self._frames = {
            table: conform_to_schema(df, table.schema)
            for table, df in dfs_by_table.items()
        }

    def read(self, table: Table, batch_ids: Sequence[int] | None = None) -> DataFrame:
        if table not in self._frames:
            return empty_frame(self.spark, table.schema)
        return filter_batches(self._frames[table], batch_ids)


class _BatchBoundedSource(Source):
    def __init__(self, whole: Source, last_batch_id: int):
        super().__init__(whole.spark)
        self._whole = whole
        self._last_batch_id = last_batch_id

    def read(self, table: Table, batch_ids: Sequence[int] | None = None) -> DataFrame:
        return self._whole.read(table, batch_ids).where(
            col("batch_id") <= self._last_batch_id
        )


class _CachedCountsSource(Source):
    def __init__(self, whole: Source, tables: Sequence[Table]):
        super().__init__(whole.spark)
        self._whole = whole
        self._tables = set(tables)
        self._counts = whole.row_counts(tables)

    def read(self, table: Table, batch_ids: Sequence[int] | None = None) -> DataFrame:
        return self._whole.read(table, batch_ids)

    def row_counts(self, tables: Sequence[Table]) -> RowCounts:
        if not self._tables.issuperset(tables):
            return self._whole.row_counts(tables)
        table_names = {table.name for table in tables}
        return {
            key: count for key, count in self._counts.items() if key[0] in table_names
        }


def filter_batches(df: DataFrame, batch_ids: Sequence[int] | None) -> DataFrame:
    """Filter to the given batches with a predicate that pushes down to Parquet and JDBC scans."""
    return df if batch_ids is None else df.where(col("batch_id").isin(list(batch_ids)))
