"""Inputs for reports and models, read from a loaded warehouse or directly from source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.model.operational import CUSTOMER, PRODUCT
from starloom.operators.changelog import BASELINE_BATCH_ID
from starloom.operators.surrogate_keys import generate_surrogate_keys
from starloom.plans.customer_rules import get_customer_attributes
from starloom.plans.product_dimension import get_product_attributes
from starloom.plans.sale_lines import (
    STORE_CHANNEL,
    WEB_CHANNEL,
    sale_lines_without_customer,
    sale_lines,
    till_sales,
    web_sales,
)
from starloom.plans.star_schema import StarSchema
from starloom.plans.store_dimension import get_store_attributes
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse


class ReportInputs:
    """Sales and dimension attributes derived from the change logs for a single report."""

    def __init__(self, source: Source):
        self.source = source

    def sales(self) -> DataFrame:
        """Return sale lines from both channels."""
        return sale_lines(self.source)

    def anonymous_sales(self) -> DataFrame:
        """Return sale lines from both channels, for reports that need no customer data."""
        return sale_lines_without_customer(self.source)

    def channel_sales(self, channel: str) -> DataFrame:
        """Return sale lines from one channel, for reports that need no customer data."""
        return {WEB_CHANNEL: web_sales, STORE_CHANNEL: till_sales}[channel](self.source)

    def customers(self) -> DataFrame:
        """Return the account columns of the customer dimension."""
        return get_customer_attributes(self.source.read(CUSTOMER))

    def products(self) -> DataFrame:
        """Return the product dimension attributes."""
        return get_product_attributes(self.source)

    def keyed_products(self) -> DataFrame:
        """Return the product dimension attributes with surrogate keys."""
        changelog = self.source.read(PRODUCT)
        keys = generate_surrogate_keys(
            changelog, changelog.limit(0), "product_id", after=0
        )
        return self.products().join(
            keys.toDF("product_id", "surrogate_key"), "product_id"
        )

    def stores(self) -> DataFrame:
        """Return the store dimension attributes."""
        return get_store_attributes(self.source)


class WarehouseInputs(ReportInputs):
    """Report inputs read from the star schema, where they are precomputed at load time.

    Data not stored in the star schema is read from staging, up to the last loaded batch.
    """

    def __init__(self, warehouse: Warehouse):
        self._star = StarSchema.open(warehouse)
        last_batch_id = max(
            self._star.sales.table.head().batches, default=BASELINE_BATCH_ID
        )
        super().__init__(warehouse.stage.up_to(last_batch_id))

    def sales(self) -> DataFrame:
        return self._star.sales.sale_lines()

    def anonymous_sales(self) -> DataFrame:
        return self.sales()

    def channel_sales(self, channel: str) -> DataFrame:
        return self.sales().where(col("channel") == channel)

    def customers(self) -> DataFrame:
        return self._star.customers.read()

    def products(self) -> DataFrame:
        return self._star.products.read()

    def keyed_products(self) -> DataFrame:
        return self.products()

    def stores(self) -> DataFrame:
        return self._star.stores.read()


def load_report_inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    """Load report inputs from a directory containing either a warehouse or the source tables."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return WarehouseInputs(warehouse)
    return ReportInputs(ParquetSource(spark, data_dir))
