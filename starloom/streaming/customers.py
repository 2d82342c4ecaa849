"""Streaming updates to the customer dimension from staged batches or raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.ingest.extract import extract_changed
from starloom.model.operational import LANDING_FEED
from starloom.model.star import PRIOR_CUSTOMER_DIM
from starloom.operators.frames import union_all
from starloom.plans.customer_dimension import CustomerDimension
from starloom.plans.customer_rules import CUSTOMER_TABLES, get_referenced_customers
from starloom.runtime.scratch import materialize
from starloom.sources.base import FrameSource
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse
from starloom.streaming.job import StreamingJob
from starloom.streaming.topic import TOPIC_ORIGIN, TopicIngestion


class StageCustomerJob(StreamingJob):
    """Loads complete batches into the dimension as they are staged, skipping redeliveries."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "staged_customers")
        self.dimension = CustomerDimension(warehouse)
        self._stage = warehouse.stage

    def input(self) -> DataFrame:
        """Return the staged customer and address rows as a single input stream."""
        return self._stage.of_system("ecommerce").read_stream(CUSTOMER_TABLES)

    def read(self) -> DataFrame:
        return self.dimension.read()

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        batch_df = materialize(batch_df)
        mixed_batch_ids = self._mixed_batches(batch_df)
        single_delivery_df = batch_df.where(~col("batch_id").isin(mixed_batch_ids))
        table_dfs = {}
        for table in CUSTOMER_TABLES:
            table_df = single_delivery_df.where(col("source_table") == table.name)
            table_dfs[table] = union_all(
                [table_df, self._stage.read(table, mixed_batch_ids)]
            )
        self.dimension.load(FrameSource(self.spark, table_dfs))

    def _mixed_batches(self, batch_df: DataFrame) -> list[int]:
        """Return the IDs of batches that mix several deliveries and must be reread from staging."""
        count_rows = batch_df.groupBy("source_table", "batch_id").count().collect()
        incoming_counts = {
            (name, batch_id): row_count for name, batch_id, row_count in count_rows
        }
        staged_counts = self._stage.row_counts(CUSTOMER_TABLES)
        common_ids = {batch_id for _, batch_id in incoming_counts} & {
            batch_id for _, batch_id in staged_counts
        }
        return sorted(
            common_ids
            & {
                batch_id
                for (_, batch_id), _ in incoming_counts.items() ^ staged_counts.items()
            }
        )


class TopicCustomerJob(TopicIngestion):
    """Ingests e-commerce messages and applies them to the customer dimension.

    A source batch is treated as one unit even if its messages span several micro-batches. When
    more messages arrive for a batch, the customers they reference are recomputed from their state
    before that batch. This can reassign the surrogate keys of customers first seen in this or
    later batches; the sales fact detects the change on its next load.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.dimension = CustomerDimension(warehouse)
        self._staged = warehouse.stage

    def read(self) -> DataFrame:
        return self.dimension.read()

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        super().apply(batch_df, epoch_id)
        table = self.dimension.table
        last_commit = self._stage.last_commit()
        head = table.head()
        parts = self._stage.changed_parts(
            CUSTOMER_TABLES, max(head.progress, 0), last_commit
        )
        parts = [
            part
            for part in parts
            if part.origin == TOPIC_ORIGIN and self._stage.has_files([part])
        ]
        if not parts:
            return
        first_batch_id = min(part.batch_id for part in parts)
        if head.batches and first_batch_id <= head.batches[-1]:
            affected_df = get_referenced_customers(
                *[self._stage.read_parts(t, parts) for t in CUSTOMER_TABLES]
            )
            self.dimension.revise(
                self._staged, first_batch_id, affected_df.select("customer_key")
            )
        staged_ids = self._staged.batch_ids(CUSTOMER_TABLES)
        self.dimension.load(
            self._staged,
            [batch_id for batch_id in staged_ids if batch_id >= first_batch_id],
        )
        table.commit(table.head(), progress=last_commit)


def stream_customer_dim(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage new customer and address batches, then stream them into the dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    job = StageCustomerJob(warehouse)
    applied_batch_ids = job.dimension.table.head().batches
    last_closed_batches = (
        dict.fromkeys(CUSTOMER_TABLES, applied_batch_ids[-1])
        if applied_batch_ids
        else None
    )
    extract_changed(
        ParquetSource(spark, data_dir),
        warehouse.stage,
        CUSTOMER_TABLES,
        last_closed_batches,
    )
    return job.drain(job.input())


def stream_topic_to_customer_dim(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream raw landing feed messages into a dimension seeded from the prior customer dimension."""
    source = ParquetSource(spark, data_dir)
    job = TopicCustomerJob(Warehouse(spark, warehouse_dir))
    job.dimension.adopt(source.read(PRIOR_CUSTOMER_DIM))
    return job.drain(job.input(source.read_stream(LANDING_FEED)))
