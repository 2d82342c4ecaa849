"""Streaming ingestion of e-commerce change messages into staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from starloom.model.operational import ECOMMERCE_TABLES, LANDING_FEED
from starloom.model.tables import (
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    SourceTable,
    StoredTable,
    Table,
    columns,
)
from starloom.operators.changelog import first_per_group
from starloom.operators.joins import upsert
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize
from starloom.sources.json_messages import parse_json_messages
from starloom.sources.parquet import ParquetSource
from starloom.storage.batch_store import Slot
from starloom.storage.warehouse import Warehouse
from starloom.streaming.job import StreamingJob

STAGED = "staged"
DUPLICATE = "duplicate"
REJECTED = "rejected"

# The origin under which messages are staged.
TOPIC_ORIGIN = "topic"

MESSAGE_LOG = StoredTable(
    "ecommerce_messages",
    columns(
        record_id=LONG,
        entity=TEXT,
        status=TEXT,
        row_id=LONG,
        updated_at=TIMESTAMP,
        supplied_fields=INT,
        batch_id=LONG,
    ),
    key=("record_id",),
    rising=("record_id", "updated_at"),
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    columns(record_id=LONG, entity=TEXT, payload=TEXT, reason=TEXT, batch_id=LONG),
)

# Messages that match on these columns describe the same change.
_DEDUP_KEY = ["entity", "row_id", "updated_at"]


class TopicIngestion(StreamingJob):
    """Validates, deduplicates and stages messages, and quarantines malformed ones.

    Among duplicates, the message with the lowest record ID is staged, even if it arrives last.
    The message log is committed last, so a retried micro-batch assigns the same statuses and
    skips the sinks it has already written to.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, MESSAGE_LOG.name)
        self._log = warehouse.table(MESSAGE_LOG)
        self._stage = warehouse.stage.of_system("ecommerce")
        self._quarantine = warehouse.quarantine(REJECTED_MESSAGES)

    @staticmethod
    def input(records_df: DataFrame) -> DataFrame:
        """Build the job's input from a stream of landing feed records."""
        messages_df = records_df.where("source_system = 'ecommerce'")
        parsed_df = parse_json_messages(
            messages_df.select("record_id", "entity", "payload", "batch_id"),
            ECOMMERCE_TABLES,
        )
        return parsed_df.withColumn(
            "payload", when(isnotnull("reason"), col("payload"))
        )

    def read(self) -> DataFrame:
        """Return one row per message with its status."""
        return self._log.read().drop("batch_id")

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        if self._log.head().progress >= epoch_id:
            return
        messages_df = materialize(batch_df)
        new_messages_df = messages_df.join(
            self._log.read_matching(messages_df), "record_id", "left_anti"
        )
        deduped_df = materialize(
            self._first_reports(new_messages_df.where("reason IS NULL"))
        )
        run_in_parallel(
            self.spark,
            lambda: self._deliver_to_stage(deduped_df, epoch_id),
            lambda: self._deliver_to_quarantine(
                new_messages_df.where("reason IS NOT NULL"), epoch_id
            ),
        )
        self._log.upsert(
            _build_log_entries(new_messages_df, deduped_df),
            progress=epoch_id,
            is_new=col("is_new"),
        )

    def _first_reports(self, valid_df: DataFrame) -> DataFrame:
        """Return deduplicated messages to stage, with any superseded log entry in ``displaced``."""
        staged_df = self._log.read_matching(valid_df, on=_DEDUP_KEY).where(
            col("status") == STAGED
        )
        return (
            first_per_group(valid_df, _DEDUP_KEY, ["record_id"])
            .join(
                staged_df.select(*_DEDUP_KEY, struct("*").alias("displaced")),
                _DEDUP_KEY,
                "left",
            )
            .where("displaced IS NULL OR record_id < displaced.record_id")
        )

    def _deliver_to_stage(self, deduped_df: DataFrame, epoch_id: int) -> None:
        """Append rows to staging, rewriting the rare batch that has a superseded row to remove."""
        if self._stage.progress() >= epoch_id:
            return
        superseded_df = deduped_df.where("displaced IS NOT NULL").select(
            "entity", "displaced.batch_id"
        )
        slots = {Slot(*row, TOPIC_ORIGIN) for row in superseded_df.distinct().collect()}
        affected_parts = (
            part for part in self._stage.parts(ECOMMERCE_TABLES) if part.slot in slots
        )
        parts_to_rewrite = sorted(
            {*affected_parts, *self._stage.piled_up(TOPIC_ORIGIN)}
        )
        table_dfs = {}
        for table in ECOMMERCE_TABLES:
            stored_df = self._stage.read_parts(table, parts_to_rewrite)
            table_dfs[table] = upsert(
                stored_df,
                _extract_table_rows(deduped_df, table),
                [table.key, table.updated_at],
            )
        self._stage.publish(
            self._stage.write(table_dfs, TOPIC_ORIGIN),
            parts_to_rewrite,
            progress=epoch_id,
        )

    def _deliver_to_quarantine(self, rejected_df: DataFrame, epoch_id: int) -> None:
        if self._quarantine.progress() < epoch_id:
            parts_to_compact = self._quarantine.piled_up(TOPIC_ORIGIN)
            output_df = rejected_df.select(*REJECTED_MESSAGES.schema.names).distinct()
            output_df = output_df.union(
                self._quarantine.read_parts(REJECTED_MESSAGES, parts_to_compact)
            )
            delivery = self._quarantine.write(
                {REJECTED_MESSAGES: output_df}, TOPIC_ORIGIN
            )
            self._quarantine.publish(delivery, parts_to_compact, progress=epoch_id)


def ingest_ecommerce_topic(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the landing feed's e-commerce messages as a stream and return the status of each."""
    job = TopicIngestion(Warehouse(spark, warehouse_dir))
    return job.drain(
        job.input(ParquetSource(spark, data_dir).read_stream(LANDING_FEED))
    )


def _extract_table_rows(messages_df: DataFrame, table: SourceTable) -> DataFrame:
    return messages_df.where(col("entity") == table.name).select(
        f"{table.name}.*", "batch_id"
    )


def _build_log_entries(messages_df: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Build log entries for new messages and mark the entries they supersede as duplicates."""
    staged_df = deduped_df.select("record_id", lit(STAGED).alias("status"))
    fallback_status = when(isnull("reason"), DUPLICATE).otherwise(REJECTED)
    inserts_df = (
        messages_df.join(staged_df, "record_id", "left")
        .withColumn("status", coalesce("status", fallback_status))
        .select(*MESSAGE_LOG.schema.names)
        .distinct()
    )
    superseded_df = deduped_df.where("displaced IS NOT NULL").select("displaced.*")
    updates_df = superseded_df.withColumns(
        {"status": lit(DUPLICATE), "is_new": lit(False)}
    )
    return inserts_df.withColumn("is_new", lit(True)).unionByName(updates_df)
