"""Point-in-time enrichment of sales with customer versions and catalogue prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starloom.model.operational import ADDRESS, CUSTOMER, PRODUCT
from starloom.model.star import CUSTOMER_HISTORY
from starloom.operators.frames import empty_frame
from starloom.operators.joins import lookup_as_of
from starloom.plans.customer_history import build_customer_versions
from starloom.plans.price_history import get_price_points, with_catalogue_price
from starloom.plans.sale_lines import sale_lines
from starloom.storage.warehouse import open_source


def enrich_as_of_sale(
    sales: DataFrame, history: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join sales to the customer history and to price points or periods as of the sale date.

    A customer has at most one version per batch, which bounds the join fan-out.
    """
    versions = history.select(
        col("customer_key").alias("customer_id"),
        col("version").alias("customer_version"),
        "is_preferred",
        "shipping_state",
        col("effective_date").alias("first_day"),
        when(~col("is_current_row"), col("expiration_date")).alias("end_day"),
    )
    sales_with_version = lookup_as_of(sales, versions, "customer_id", "sale_date")
    return with_catalogue_price(sales_with_version, prices, "sale_date").select(
        "channel",
        "sale_id",
        "sale_date",
        "amount_cents",
        "customer_version",
        "is_preferred",
        "shipping_state",
        "catalogue_cents",
    )


def sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer version and catalogue price in effect on its date."""
    source = open_source(spark, data_dir)
    history = build_customer_versions(
        empty_frame(spark, CUSTOMER_HISTORY.schema),
        source.read(CUSTOMER),
        source.read(ADDRESS),
    )
    return enrich_as_of_sale(
        sale_lines(source), history, get_price_points(source.read(PRODUCT))
    )
