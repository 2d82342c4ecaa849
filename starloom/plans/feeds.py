"""Load the warehouse from its three feeds: CSV records, topic messages and store extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.ingest.extract import extract_changed
from starloom.ingest.instore import InstoreExtract
from starloom.ingest.inventory import ingest_inventory_files, ingest_inventory_records
from starloom.model.operational import INVENTORY, LANDING_FEED, SYSTEMS
from starloom.operators.joins import lookup
from starloom.plans.star_schema import DIMENSION_KEYS, StarSchema
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import scratch_scope
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse
from starloom.streaming.topic import TopicIngestion

# Dimension columns joined to the fact in the job's output to show that every foreign key resolves.
DISPLAY_COLUMNS = {
    "customer_dim": ("email", "shipping_zip"),
    "product_dim": ("category",),
    "store_dim": ("state",),
    "date_dim": ("week_start",),
}


def ingest_all_feeds(
    source: ParquetSource, warehouse: Warehouse, csv_dir: str | None = None
) -> None:
    """Stage each system's tables and feed, running the systems in parallel.

    Blocks until all three have caught up and raises if any fails. Data already staged by the
    other systems is kept for the next run.
    """
    loaded_through = StarSchema(warehouse).loaded_through()
    extract = partial(
        extract_changed, source, warehouse.stage, loaded_through=loaded_through
    )

    def ingest_ecommerce() -> None:
        extract(SYSTEMS["ecommerce"])
        topic = TopicIngestion(warehouse)
        topic.drain(topic.input(source.read_stream(LANDING_FEED)))

    def ingest_inventory() -> None:
        extract(SYSTEMS["inventory"])
        with scratch_scope(warehouse.spark):
            records = source.read(LANDING_FEED).where(
                col("source_system") == INVENTORY.system
            )
            ingest_inventory_records(records, warehouse)
        if csv_dir:
            ingest_inventory_files(csv_dir, warehouse)

    def ingest_instore() -> None:
        job = InstoreExtract(warehouse)
        if completed_batches := job.manifest.head().batches:
            extract_changed(
                source.up_to(completed_batches[-1]),
                warehouse.stage,
                SYSTEMS["instore"],
                loaded_through,
            )
        job.run(source)

    run_in_parallel(warehouse.spark, ingest_ecommerce, ingest_inventory, ingest_instore)


def feeds_to_star_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Ingest the three feeds, load all staged data and return the fact joined to its dimensions.

    A cycle is complete once all ingestions have finished, even if one had no rows for it. This job
    therefore closes every batch it finds, so run it only after the source systems have ended their
    cycle. Late-arriving rows for a closed batch are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_all_feeds(ParquetSource(spark, data_dir), warehouse, csv_dir)
    star = StarSchema(warehouse)
    star.load_staged()
    star.check_keys()

    tables = star.tables()
    sales = tables["sales_fact"]
    for name, (key, foreign_key) in DIMENSION_KEYS.items():
        dimension = tables[name].select(
            col(key).alias(foreign_key), *DISPLAY_COLUMNS[name]
        )
        sales = lookup(sales, dimension, foreign_key)
    return sales
