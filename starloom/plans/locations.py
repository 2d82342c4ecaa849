"""Standardize customer, store and supplier locations into a common format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starloom.functions.addresses import (
    parse_one_line_address,
    parse_postal_address,
    standardize_place,
)
from starloom.model.operational import ADDRESS, STORE_LOCATION, SUPPLIER
from starloom.model.tables import SourceTable
from starloom.operators.frames import union_all
from starloom.sources.base import Source
from starloom.storage.warehouse import open_source

LOCATION_TABLES = (ADDRESS, STORE_LOCATION, SUPPLIER)


def location_columns(table: SourceTable) -> list[Column]:
    """Return standardized city, state and zip columns for one of the :data:`LOCATION_TABLES`."""
    if table is STORE_LOCATION:
        return standardize_place(
            "store_location_city", "store_location_state", "store_location_zip_code"
        )
    if table is ADDRESS:
        parsed = parse_postal_address(col("customer_address"))
    elif table is SUPPLIER:
        parsed = parse_one_line_address(col("supplier_address"))
    else:
        raise ValueError(f"{table.name} holds no places")
    return standardize_place(parsed["city"], parsed["state"], parsed["zip"])


def standardize_locations(source: Source) -> DataFrame:
    """Return one standardized row per current address, store location and supplier."""
    locations = union_all(
        source.current(table).select(
            lit(table.name).alias("source_table"),
            col(table.key).alias("location_id"),
            *location_columns(table),
        )
        for table in LOCATION_TABLES
    )
    is_complete = expr("city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL")
    return locations.withColumn("is_complete", is_complete)


def location_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized city, state and zip of every customer address, store and supplier."""
    return standardize_locations(open_source(spark, data_dir))
