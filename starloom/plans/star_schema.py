"""Load, validate and query the five tables of the star schema."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from starloom.functions.numbers import total
from starloom.model.star import UNKNOWN_KEY
from starloom.model.tables import SourceTable
from starloom.operators.frames import union_all
from starloom.operators.joins import shuffle_if_large_files
from starloom.plans.customer_dimension import CustomerDimension
from starloom.plans.date_dimension import DateDimension
from starloom.plans.product_dimension import ProductDimension
from starloom.plans.sales_fact import SalesFact
from starloom.plans.store_dimension import StoreDimension
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse

# Maps each dimension to its key column and the fact table's foreign key column.
DIMENSION_KEYS = {
    "customer_dim": ("surrogate_key", "customer_sk"),
    "product_dim": ("surrogate_key", "product_sk"),
    "store_dim": ("surrogate_key", "store_sk"),
    "date_dim": ("date_key", "date_key"),
}

# Excluded from the views because analysts do not need them.
SENSITIVE_COLUMNS = ("password", "credit_card_number")

QUARTERLY_SALES_SQL = """
SELECT d.calendar_year, d.calendar_quarter, f.channel,
       coalesce(p.category, 'N/A') AS category,
       coalesce(c.referral_type, 'N/A') AS referral_type,
       count(*) AS line_count,
       count(DISTINCT s.store_id) AS stores,
       coalesce(sum(f.amount_cents), 0) AS net_cents
FROM sales_fact f
LEFT JOIN date_dim d ON d.date_key = f.date_key
LEFT JOIN product_dim p ON p.surrogate_key = f.product_sk
LEFT JOIN customer_dim c ON c.surrogate_key = f.customer_sk
LEFT JOIN store_dim s ON s.surrogate_key = f.store_sk
GROUP BY 1, 2, 3, 4, 5
"""


class DanglingKeyError(RuntimeError):
    """Raised when a foreign key in the fact table has no matching dimension row."""


class StarSchema:
    """The four dimensions and the sales fact table of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._stage = warehouse.stage
        self.customers = CustomerDimension(warehouse)
        self.products = ProductDimension(warehouse)
        self.stores = StoreDimension(warehouse)
        self.dates = DateDimension(warehouse)
        self.sales = SalesFact(warehouse)
        self._dimensions = (self.customers, self.products, self.stores, self.dates)
        self.loads = (*self._dimensions, self.sales)

    @classmethod
    def open(cls, warehouse: Warehouse) -> "StarSchema":
        """Open an existing star schema, raising ``FileNotFoundError`` if any table is missing."""
        star = cls(warehouse)
        if not all(load.table.exists() for load in star.loads):
            raise FileNotFoundError(f"{warehouse.folder} holds no star schema")
        return star

    def load(self, source: Source, batch_ids: Sequence[int] | None = None) -> None:
        """Load pending batches into the dimensions in parallel, then into the fact table."""
        tasks = [
            partial(dimension.load, source, batch_ids) for dimension in self._dimensions
        ]
        run_in_parallel(self.spark, *tasks)
        self.sales.load(source, batch_ids)

    def load_staged(self, batch_ids: Sequence[int] | None = None) -> None:
        """Run :meth:`review_feeds`, then :meth:`load` from the staging area."""
        self.review_feeds()
        self.load(self._stage, batch_ids)

    def review_feeds(self) -> None:
        """Quarantine feed data added to already loaded batches since the last review."""
        fact = self.sales.table
        commits = self._stage.commits()
        if (reviewed_commits := fact.head().notes.get("stage")) != commits:
            self._stage.quarantine_late_feeds(
                reviewed_commits or commits, self.loaded_through()
            )
            fact.note(stage=commits)

    def tables(self) -> dict[str, DataFrame]:
        """Return the stored tables, keyed by name."""
        return {load.table.declaration.name: load.read() for load in self.loads}

    def loaded_through(self) -> dict[SourceTable, int]:
        """Return the highest batch ID applied by any load that reads each source table."""
        watermarks = {}
        for load in self.loads:
            for batch_id, table in product(load.table.head().batches[-1:], load.inputs):
                watermarks[table] = max(batch_id, watermarks.get(table, batch_id))
        return watermarks

    def check_keys(self) -> None:
        """Raise :class:`DanglingKeyError` if a non-zero fact key is missing from its dimension.

        Only fact rows written since the last check are read. This is sufficient because a load
        rewrites every row whose dimension key has changed or been removed.
        """
        fact, tables = self.sales.table, self.tables()
        version = fact.head().number
        checked_version = fact.head().notes.get("keys_checked", 0)
        if version == checked_version:
            return
        fk_columns = [fk_column for _, fk_column in DIMENSION_KEYS.values()]
        unchecked_rows = self.sales.visible(fact.written_since(checked_version))
        fact_keys = unchecked_rows.unpivot([], fk_columns, "pointer", "key")
        dim_keys = union_all(
            tables[name].select(lit(fk_column).alias("pointer"), col(key).alias("key"))
            for name, (key, fk_column) in DIMENSION_KEYS.items()
        )
        resolved = fact_keys.where(col("key") != UNKNOWN_KEY).distinct()
        dangling = resolved.join(
            shuffle_if_large_files(dim_keys), ["pointer", "key"], "left_anti"
        )
        counts = dict(dangling.groupBy("pointer").count().collect())
        if counts:
            raise DanglingKeyError(
                f"numbers of fact keys without a dimension row: {counts}"
            )
        fact.note(keys_checked=version + 1)

    def control_totals(self) -> DataFrame:
        """Return each table's row count and maximum key.

        The fact table also reports its total amount and the number of rows with unresolved keys.
        """
        tables = self.tables()
        is_unresolved = (col("product_sk") == UNKNOWN_KEY) | (
            col("customer_sk") == UNKNOWN_KEY
        )
        aggs_by_table = {
            **{
                name: [F.max(key).alias("max_key")]
                for name, (key, _) in DIMENSION_KEYS.items()
            },
            "sales_fact": [
                F.max("date_key").alias("max_key"),
                total("amount_cents").alias("amount_cents"),
                count_if(is_unresolved).alias("unresolved_rows"),
            ],
        }
        return union_all(
            tables[name].agg(
                lit(name).alias("table_name"), count("*").alias("row_count"), *aggs
            )
            for name, aggs in aggs_by_table.items()
        )

    def publish_views(self) -> None:
        """Register each table's current snapshot as a temp view, without sensitive columns."""
        for name, df in self.tables().items():
            df.drop(*SENSITIVE_COLUMNS).createOrReplaceTempView(name)


def adhoc_star_sql(
    spark: SparkSession, data_dir: str, *, sql: str = QUARTERLY_SALES_SQL
) -> DataFrame:
    """Run SQL against the five star schema views (default: quarterly sales by category).

    If ``data_dir`` contains a warehouse, it is queried as is. If it contains source tables, all
    their batches are first loaded into a new warehouse.
    """
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists():
        warehouse = Warehouse(spark)
        StarSchema(warehouse).load(ParquetSource(spark, data_dir))
    StarSchema.open(warehouse).publish_views()
    return spark.sql(sql)
