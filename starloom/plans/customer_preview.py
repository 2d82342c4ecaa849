"""Dry run of the customer load that exposes each step's output without committing anything.

If the warehouse already has a customer dimension, these jobs preview its pending batches.
Otherwise they preview loading every batch into the prior dimension provided by the source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.model.star import CUSTOMER_DIM, PRIOR_CUSTOMER_DIM
from starloom.operators.changelog import first_per_group
from starloom.operators.joins import semi_join, upsert
from starloom.operators.surrogate_keys import get_key_stats
from starloom.plans.customer_dimension import (
    CustomerDimension,
    compute_dimension_upserts,
)
from starloom.plans.customer_rules import (
    get_customer_changes,
    get_referenced_customers,
    rejected_addresses,
    with_customer_arrival,
)
from starloom.runtime.scratch import materialize
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse


class LoadPreview:
    """Previews the effect of applying all or selected source batches to a dimension."""

    def __init__(
        self, source: Source, dimension: DataFrame, batches: Sequence[int] | None = None
    ):
        self._customers = source.read(CUSTOMER, batches)
        self._addresses = source.read(ADDRESS, batches)
        self._named = get_referenced_customers(self._customers, self._addresses)
        self._dimension = dimension

    def keys(self) -> DataFrame:
        """Return each batch's customer keys with their ``action``: insert, update or reject."""
        customer_keys = self._named.distinct().withColumn(
            "customer_id", col("customer_key")
        )
        action = (
            when(col("customer_batch_id") == col("batch_id"), "insert")
            .when(col("has_customer"), "update")
            .otherwise("reject")
        )
        return with_customer_arrival(
            customer_keys, self._customers, self._dimension
        ).select("batch_id", "customer_key", action.alias("action"))

    def stored_rows(self) -> DataFrame:
        """Return the existing dimension rows for customers referenced by the batches."""
        return semi_join(self._dimension, self._named, "customer_key")

    def supplied_values(self) -> DataFrame:
        """Return one partial dimension row per customer and batch."""
        return get_customer_changes(self._customers, self._addresses)

    def written_rows(self, inserted: bool) -> DataFrame:
        """Return the full rows that each batch would insert, or update if ``inserted`` is false."""
        changed_rows = self._changed_rows().where(col("is_insert") == inserted)
        return changed_rows.select(*CUSTOMER_DIM.schema.names, "batch_id")

    def result(self) -> DataFrame:
        """Return the full dimension as it would be after the last batch."""
        key_cols = ["customer_key", "surrogate_key"]
        latest_rows = materialize(
            first_per_group(self._changed_rows(), key_cols, [desc("batch_id")])
        )
        return upsert(self._dimension, latest_rows, "customer_key").select(
            *CUSTOMER_DIM.schema.names
        )

    def rejects(self) -> DataFrame:
        """Return the address rows that would be quarantined, with their rejection reason."""
        return rejected_addresses(self._addresses, self._customers, self._dimension)

    def _changed_rows(self) -> DataFrame:
        highest_key = get_key_stats(self._dimension).highest_key
        return compute_dimension_upserts(
            self._customers, self._addresses, self.stored_rows(), highest_key
        )


def incremental_keys(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each batch's customer keys, classified as insert, update or reject."""
    return _build_preview(spark, data_dir, warehouse_dir).keys()


def dim_read_by_keys(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the current state of the dimension rows that the batches would affect."""
    return _build_preview(spark, data_dir, warehouse_dir).stored_rows()


def customer_transform(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return decoded and parsed values per customer and batch, with null where none is supplied."""
    return _build_preview(spark, data_dir, warehouse_dir).supplied_values()


def new_rows(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the dimension rows that each batch would insert, with surrogate keys and defaults."""
    return _build_preview(spark, data_dir, warehouse_dir).written_rows(inserted=True)


def updated_rows(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the dimension rows that each batch would update, with the changes applied."""
    return _build_preview(spark, data_dir, warehouse_dir).written_rows(inserted=False)


def load_rejects(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the address rows that the load would quarantine, with their rejection reason."""
    return _build_preview(spark, data_dir, warehouse_dir).rejects()


def _build_preview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> LoadPreview:
    source = ParquetSource(spark, data_dir)
    dimension = (
        CustomerDimension(Warehouse(spark, warehouse_dir)) if warehouse_dir else None
    )
    if dimension and dimension.table.exists():
        return LoadPreview(source, dimension.read(), dimension.pending(source))
    return LoadPreview(source, source.read(PRIOR_CUSTOMER_DIM))
