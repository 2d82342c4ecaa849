"""SCD Type 2 history of the customer dimension, with one row per customer version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.star import CUSTOMER_DIM, CUSTOMER_HISTORY, OPEN_END_DATE
from starloom.operators.frames import union_all
from starloom.operators.ordered import with_row_number
from starloom.operators.surrogate_keys import get_key_stats, with_surrogate_keys
from starloom.plans.customer_rules import (
    CUSTOMER_TABLES,
    get_customer_changes,
    get_referenced_customers,
    apply_changes_per_batch,
)
from starloom.plans.loading import IncrementalLoad
from starloom.runtime.scratch import materialize
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse

# Changes to these columns alone do not create a new version.
UNTRACKED_COLUMNS = (
    "surrogate_key",
    "effective_date",
    "expiration_date",
    "is_current_row",
    "last_update_date",
)


class CustomerHistory(IncrementalLoad):
    """Loads the history table. An expired version and its successor are committed atomically."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, CUSTOMER_HISTORY, CUSTOMER_TABLES)

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        customers = source.read(CUSTOMER, batch_ids)
        addresses = source.read(ADDRESS, batch_ids)
        customer_keys = get_referenced_customers(customers, addresses)
        current_rows = self.table.read_matching(
            customer_keys, on=["customer_key"]
        ).where("is_current_row")
        versions = build_customer_versions(current_rows, customers, addresses)
        new_or_expired = materialize(
            versions.where("surrogate_key IS NULL OR NOT is_current_row")
        )

        highest_key = get_key_stats(self.table.read()).highest_key
        key_cols = ["batch_id", "customer_key"]
        new_versions = new_or_expired.where("surrogate_key IS NULL").select(*key_cols)
        new_keys = with_row_number(
            new_versions, key_cols, "new_surrogate_key", start=highest_key + 1
        )
        upserts = with_surrogate_keys(new_or_expired, new_keys, key_cols)
        self.table.upsert(upserts, batch_ids, is_new=col("surrogate_key") > highest_key)


def build_customer_versions(
    current_rows: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the versions in ``current_rows`` plus the new versions created by the input batches.

    New versions have no surrogate key yet. Effective dates never decrease from one version to the
    next, so late-arriving rows keep the validity periods in order.
    """
    baseline = current_rows.withColumn("surrogate_key", lit(None).cast("long"))
    batch_states = apply_changes_per_batch(
        baseline, get_customer_changes(customers, addresses)
    )
    timeline = union_all(
        [
            current_rows,
            batch_states.withColumn("effective_date", col("last_update_date")),
        ]
    )

    customer_window = Window.partitionBy("customer_key").orderBy("batch_id")
    tracked_values = struct(
        *[c for c in CUSTOMER_DIM.schema.names if c not in UNTRACKED_COLUMNS]
    )
    begins_version = ~tracked_values.eqNullSafe(
        lag(tracked_values).over(customer_window)
    )
    version_offset = coalesce(first("version").over(customer_window) - 1, lit(0))
    versions = (
        timeline.withColumn("begins_version", begins_version)
        .where("begins_version")
        .withColumns(
            {
                "version": version_offset + row_number().over(customer_window),
                "effective_date": F.max("effective_date").over(customer_window),
            }
        )
        .withColumn("superseded_on", lead("effective_date").over(customer_window))
    )
    return versions.withColumns(
        {
            "expiration_date": coalesce("superseded_on", lit(OPEN_END_DATE)),
            "is_current_row": isnull("superseded_on"),
        }
    ).select(*CUSTOMER_HISTORY.schema.names)


def customer_dim_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all pending batches into the SCD Type 2 customer history and return it."""
    history = CustomerHistory(Warehouse(spark, warehouse_dir))
    history.load(ParquetSource(spark, data_dir))
    return history.read()
