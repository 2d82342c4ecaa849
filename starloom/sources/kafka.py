"""Kafka source that reads the e-commerce change topic as landing-feed records."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, lit, substring_index

from starloom.model.operational import LANDING_FEED
from starloom.operators.frames import conform_to_schema

MAX_TOPIC_PARTITIONS = 2**16


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    first_day: date,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as a stream of landing-feed records. Requires Spark's Kafka connector."""
    reader_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **(options or {}),
    }
    return to_landing_records(
        spark.readStream.load(format="kafka", **reader_options), first_day
    )


def to_landing_records(messages_df: DataFrame, first_day: date) -> DataFrame:
    """Convert rows from Spark's Kafka source to landing-feed records.

    A message's key is ``<table>:<id>`` and its value is the JSON row. Each day in the session time
    zone is one batch, and ``first_day`` is batch 1. Record ids are unique within the topic and
    increase within a partition. All messages with the same key are in the same partition.
    """
    entity = substring_index(col("key").cast("string"), ":", 1)
    records_df = messages_df.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + col("partition")).alias("record_id"),
        lit("ecommerce").alias("source_system"),
        coalesce(entity, lit("")).alias("entity"),
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
        (datediff("timestamp", lit(first_day)) + 1).alias("batch_id"),
    )
    return conform_to_schema(records_df, LANDING_FEED.schema)
