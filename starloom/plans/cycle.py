"""The load cycle: stage each system independently and transform only batches all three delivered."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from starloom.functions.numbers import total
from starloom.ingest.extract import extract_changed
from starloom.model.operational import SOURCE_TABLES, SYSTEMS
from starloom.plans.star_schema import StarSchema
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse, open_source


def get_batch_readiness(source: Source) -> DataFrame:
    """Return one row per batch with each system's row count and whether it can be transformed.

    A batch is ready when no system is missing, and runnable when all earlier batches are ready too.
    """
    table_name = col("source_table")
    row_counts = [
        total("row_count", table_name.isin([table.name for table in tables])).alias(
            f"{name}_rows"
        )
        for name, tables in SYSTEMS.items()
    ]
    missing_systems = [when(col(f"{name}_rows") == 0, name) for name in sorted(SYSTEMS)]
    batches = (
        source.batch_sizes(SOURCE_TABLES)
        .groupBy("batch_id")
        .agg(*row_counts)
        .withColumn("missing_systems", concat_ws(",", *missing_systems))
        .withColumn("is_ready", col("missing_systems") == "")
    )
    first_incomplete_id = batches.where("NOT is_ready").agg(F.min("batch_id")).scalar()
    is_runnable = coalesce(col("batch_id") < first_incomplete_id, lit(True))
    return batches.withColumn("is_runnable", is_runnable)


def stage_all_systems(source: Source, warehouse: Warehouse) -> None:
    """Stage new or changed data from all systems in parallel. Loaded batches are closed."""
    loaded_through = StarSchema(warehouse).loaded_through()
    extract_tasks = [
        partial(extract_changed, source, warehouse.stage, tables, loaded_through)
        for tables in SYSTEMS.values()
    ]
    run_in_parallel(warehouse.spark, *extract_tasks)


def get_runnable_batches(source: Source) -> list[int]:
    """Return the ids of the batches that can be transformed, in ascending order."""
    return sorted(
        row.batch_id
        for row in get_batch_readiness(source).where("is_runnable").collect()
    )


def transform_runnable_batches(warehouse: Warehouse) -> list[int]:
    """Load runnable staged batches into the star schema, validate keys and return the batch ids."""
    batch_ids = get_runnable_batches(warehouse.stage)
    star = StarSchema(warehouse)
    star.load_staged(batch_ids)
    star.check_keys()
    return batch_ids


def cycle_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch has been delivered by all three systems and can be transformed."""
    return get_batch_readiness(open_source(spark, data_dir))


def star_schema_cycle(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all systems, load the star schema for complete cycles and return control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    stage_all_systems(ParquetSource(spark, data_dir), warehouse)
    last_batch_id = lit(max(transform_runnable_batches(warehouse), default=None)).cast(
        "long"
    )
    return (
        StarSchema(warehouse)
        .control_totals()
        .withColumn("last_batch_id", last_batch_id)
    )
