"""Product dimension, denormalized with the name of each product's preferred supplier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starloom.functions.dates import day_of
from starloom.functions.text import normalize_code, null_if_empty
from starloom.ingest.extract import extract
from starloom.model.operational import PRODUCT, SUPPLIER
from starloom.model.star import NOT_AVAILABLE, PRODUCT_DIM
from starloom.operators.changelog import get_latest_per_batch, coalesce_changes
from starloom.operators.joins import lookup, shuffle_if_large_files
from starloom.plans.loading import IncrementalLoad, merge_dimension_changes
from starloom.plans.replica import Replica
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse

# Dimension columns copied unchanged from the source column "product_<name>".
COPIED_COLUMNS = (
    "name",
    "description",
    "brand",
    "unit_cost",
    "introduced_date",
    "discontinued",
    "no_longer_offered",
    "preferred_supplier_id",
)


class ProductDimension(IncrementalLoad):
    """Product dimension load. Changes to a preferred supplier propagate to all its products."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, PRODUCT_DIM, [PRODUCT, SUPPLIER])
        self._suppliers = Replica(warehouse, SUPPLIER)

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        changelog = source.read(PRODUCT, batch_ids)
        changed_suppliers = _select_supplier_names(source.read(SUPPLIER, batch_ids))
        supplier_products = self.table.read_matching(
            changed_suppliers, on=["preferred_supplier_id"]
        )
        affected_ids = changelog.select("product_id").union(
            supplier_products.select("product_id")
        )
        _, products = run_in_parallel(
            self.spark,
            lambda: self._suppliers.load(source, batch_ids),
            lambda: merge_dimension_changes(
                self.table,
                self.table.read_matching(affected_ids),
                changelog,
                get_product_changes(changelog),
            ),
        )
        supplier_names = shuffle_if_large_files(
            _select_supplier_names(self._suppliers.read())
        )
        updates = lookup(
            products.drop("supplier_name"), supplier_names, "preferred_supplier_id"
        )
        self.table.upsert(
            updates.fillna(NOT_AVAILABLE, ["category", "supplier_name"]), batch_ids
        )


def get_product_changes(changelog: DataFrame) -> DataFrame:
    """Return each product's latest values per batch. Blank categories become null (no update)."""
    return get_latest_per_batch(changelog, PRODUCT).select(
        "product_id",
        "batch_id",
        *[expr(f"product_{name} AS {name}") for name in COPIED_COLUMNS],
        null_if_empty(normalize_code("product_category")).alias("category"),
        day_of("product_updated_at").alias("last_update_date"),
    )


def get_product_attributes(source: Source) -> DataFrame:
    """Return the product dimension attributes, excluding the surrogate key and supplier name."""
    products = coalesce_changes(get_product_changes(source.read(PRODUCT)), "product_id")
    return products.fillna(NOT_AVAILABLE, ["category"])


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's product category, defaulting to "N/A" for a null or unknown product."""
    categories = products.select("product_id", "category")
    return lookup(df, categories, "product_id").fillna(NOT_AVAILABLE, ["category"])


def product_dim_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the pending product and supplier batches, load them and return the dimension."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    dimension = ProductDimension(warehouse)
    extract(source, warehouse.stage, dimension.inputs, dimension.pending(source))
    dimension.load(warehouse.stage)
    return dimension.read()


def _select_supplier_names(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        col("supplier_id").alias("preferred_supplier_id"), "supplier_name"
    )
