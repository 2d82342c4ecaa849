"""The store dimension, including each store's latest standardized location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starloom.functions.addresses import PLACE_FIELDS
from starloom.ingest.extract import extract
from starloom.model.operational import STORE, STORE_LOCATION
from starloom.model.star import NOT_AVAILABLE, STORE_DIM
from starloom.operators.changelog import (
    get_latest_per_batch,
    first_per_group,
    coalesce_changes,
)
from starloom.plans.loading import IncrementalLoad, merge_dimension_changes
from starloom.plans.locations import location_columns
from starloom.plans.replica import Replica
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse

# Dimension columns copied unchanged from the source column "store_<name>".
COPIED_COLUMNS = (
    "name",
    "manager_name",
    "number_of_employees",
    "opened_date",
    "closed_date",
)


class StoreDimension(IncrementalLoad):
    """Incremental load of the store dimension.

    A location can arrive before its store or be reassigned to another store, so current locations
    are kept in a replica and rejoined to all stores on each load. Only changed rows are upserted.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, STORE_DIM, [STORE, STORE_LOCATION])
        self._locations = Replica(warehouse, STORE_LOCATION)

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        changelog = source.read(STORE, batch_ids)
        existing = self.read()
        _, stores = run_in_parallel(
            self.spark,
            lambda: self._locations.load(source, batch_ids),
            lambda: merge_dimension_changes(
                self.table, existing, changelog, get_store_changes(changelog)
            ),
        )
        enriched = _with_location(stores, self._locations.read()).select(
            *existing.columns
        )
        self.table.upsert(enriched.subtract(existing), batch_ids)


def get_store_changes(changelog: DataFrame) -> DataFrame:
    """Return the dimension attributes from the latest row per store and batch."""
    select_exprs = [f"store_{name} AS {name}" for name in COPIED_COLUMNS]
    return get_latest_per_batch(changelog, STORE).selectExpr(
        "store_id", "batch_id", *select_exprs
    )


def get_store_attributes(source: Source) -> DataFrame:
    """Return the store dimension rows without their surrogate keys."""
    stores = coalesce_changes(get_store_changes(source.read(STORE)), "store_id")
    return _with_location(stores, source.current(STORE_LOCATION))


def store_dim_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the pending store and location batches, load them and return the dimension."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    dimension = StoreDimension(warehouse)
    extract(source, warehouse.stage, dimension.inputs, dimension.pending(source))
    dimension.load(warehouse.stage)
    return dimension.read()


def _with_location(stores: DataFrame, current_locations: DataFrame) -> DataFrame:
    latest_first = [desc("store_updated_at"), desc("store_location_id")]
    latest_locations = first_per_group(
        current_locations, ["store_id"], latest_first
    ).select(
        "store_id",
        *location_columns(STORE_LOCATION),
        col("store_location_sq_footage").alias("sq_footage"),
    )
    enriched = stores.drop(*PLACE_FIELDS, "sq_footage").join(
        latest_locations, "store_id", "left"
    )
    return enriched.fillna(NOT_AVAILABLE, list(PLACE_FIELDS))
