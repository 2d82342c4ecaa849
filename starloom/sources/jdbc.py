"""JDBC source for operational tables in a database such as PostgreSQL or MySQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.model.tables import SourceTable
from starloom.operators.frames import conform_to_schema, empty_frame, union_all
from starloom.sources.base import BATCH_FINGERPRINT_EXPRS, BATCH_SIZES_SCHEMA, Source


class JdbcSource(Source):
    """A source that uses Spark's JDBC reader. The JDBC driver JAR must be on the classpath.

    Args:
        spark: The active SparkSession.
        options: JDBC reader options: ``url`` and, as needed, ``user`` and ``password``.
        table_names: Mapping of declared table names to database table names, where they differ.
        connections: Number of primary key range partitions to read in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        table_names: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        super().__init__(spark)
        self._options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **options}
        self._table_names = dict(table_names or {})
        self._connections = connections

    def read(
        self, table: SourceTable, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        from_where_sql = f"FROM {self._name(table)} WHERE {_batch_condition(batch_ids)}"
        bounds_query = f"SELECT MIN({table.key}) AS lowest, MAX({table.key}) AS highest {from_where_sql}"
        lower_bound, upper_bound = self._select(bounds_query).first()
        if lower_bound is None:
            return empty_frame(self.spark, table.schema)
        df = self._select(
            f"SELECT {', '.join(table.schema.names)} {from_where_sql}",
            partitionColumn=table.key,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self._connections,
        )
        return conform_to_schema(df, table.schema)

    def batch_sizes(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Count rows per table and batch in the database, to avoid transferring them to Spark."""
        count_queries = (
            f"SELECT '{table.name}' AS source_table, batch_id, COUNT(*) AS row_count "
            f"FROM {self._name(table)} GROUP BY batch_id"
            for table in tables
        )
        return union_all(
            conform_to_schema(self._select(query), BATCH_SIZES_SCHEMA)
            for query in count_queries
        )

    def _batch_marks(self, table: SourceTable) -> DataFrame:
        agg_exprs = ", ".join(BATCH_FINGERPRINT_EXPRS).format(**vars(table))
        table_name = self._name(table)
        return self._select(
            f"SELECT batch_id, {agg_exprs} FROM {table_name} GROUP BY batch_id"
        )

    def _name(self, table: SourceTable) -> str:
        return self._table_names.get(table.name, table.name)

    def _select(self, query: str, **partition_options: str | int) -> DataFrame:
        options = {
            **self._options,
            **partition_options,
            "dbtable": f"({query}) AS selected",
        }
        return self.spark.read.load(format="jdbc", **options)


def _batch_condition(batch_ids: Sequence[int] | None) -> str:
    if batch_ids is None:
        return "1 = 1"
    return f"batch_id IN ({', '.join(str(int(batch_id)) for batch_id in batch_ids) or 'NULL'})"
