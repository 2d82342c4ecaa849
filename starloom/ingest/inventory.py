"""Ingest daily inventory CSV files, staging valid records and quarantining invalid ones."""

import re
from collections.abc import Sequence
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, when

from starloom.model.operational import INVENTORY, LANDING_FEED
from starloom.model.tables import LONG, TEXT, Table, columns
from starloom.runtime.files import Folder
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.csv_records import parse_csv_records, read_csv_files
from starloom.sources.parquet import ParquetSource
from starloom.storage.batch_store import Slot
from starloom.storage.warehouse import Warehouse

REJECTED_RECORDS = Table(
    "rejected_inventory_records",
    columns(record_id=LONG, file_name=TEXT, payload=TEXT, reason=TEXT, batch_id=LONG),
)

# Origin assigned to landing-feed records. In file-based ingestion, each file has its own origin.
FEED = "feed"

_FIELDS = [column.name for column in INVENTORY.payload_fields]
_DELIVERED_FILE = re.compile(r"batch_id=(-?\d+)(/[^_./][^/]*)+")


def ingest_inventory_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage or quarantine landing-feed records, overwriting the feed's data for their batches.

    Returns one row per record with an ``accepted`` flag and, if accepted, its typed values.
    """
    parsed = _validate_records(records)
    batch_ids = [row.batch_id for row in parsed.select("batch_id").distinct().collect()]
    stage = warehouse.stage.of_system(INVENTORY.system)
    quarantine = warehouse.quarantine(REJECTED_RECORDS)
    accepted = parsed.where("accepted")
    rejected = parsed.where("NOT accepted")
    run_in_parallel(
        warehouse.spark,
        lambda: stage.replace({INVENTORY: accepted}, batch_ids, FEED),
        lambda: quarantine.replace({REJECTED_RECORDS: rejected}, batch_ids, FEED),
    )
    return parsed.select("record_id", "batch_id", "accepted", *_FIELDS)


def ingest_inventory_files(csv_dir: str, warehouse: Warehouse) -> list[str]:
    """Stage or quarantine records from new and modified files, and return the file names.

    Files can be at any depth under ``batch_id=<number>`` directories. Names starting with "_" or
    "." are skipped as in-progress writes. A file whose size or modification time has changed is
    reingested and overwrites its previous records. Records from deleted files are retained.
    """
    folder = Folder(warehouse.spark, csv_dir)
    stage = warehouse.stage.of_system(INVENTORY.system)
    ingested_fingerprints = stage.marks()
    file_names = []
    fingerprints = {}
    for name, fingerprint in folder.file_marks().items():
        if path_match := _DELIVERED_FILE.fullmatch(name):
            slot = Slot(
                INVENTORY.name,
                int(path_match[1]),
                f"file-{md5(name.encode()).hexdigest()}",
            )
            if ingested_fingerprints.get(slot) != fingerprint:
                file_names.append(name)
                fingerprints[slot] = fingerprint
    if not file_names:
        return []

    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.url(name)) for name in file_names
    ]
    quarantine = warehouse.quarantine(REJECTED_RECORDS)
    with scratch_scope(warehouse.spark):
        parsed = _validate_records(read_csv_files(warehouse.spark, paths, INVENTORY))
        parsed = parsed.withColumn("origin", concat(lit("file-"), F.md5("file_name")))
        accepted, rejected = run_in_parallel(
            warehouse.spark,
            lambda: stage.write({INVENTORY: parsed.where("accepted")}, origin=None),
            lambda: quarantine.write(
                {REJECTED_RECORDS: parsed.where("NOT accepted")}, origin=None
            ),
        )
    # Publish the stage last, because its fingerprints mark the files as ingested.
    quarantine.publish(
        rejected, [slot._replace(table=REJECTED_RECORDS.name) for slot in fingerprints]
    )
    stage.publish(accepted, fingerprints, fingerprints)
    return file_names


def ingest_inventory_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_ids: Sequence[int] | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Ingest the landing feed's inventory CSV records and return their validation results."""
    records = ParquetSource(spark, data_dir).read(LANDING_FEED, batch_ids)
    return ingest_inventory_records(
        records.where(col("source_system") == INVENTORY.system),
        Warehouse(spark, warehouse_dir),
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Return typed values for ``accepted`` records, and the payload and reason for rejects."""
    is_valid = isnull("reason")
    return materialize(
        parse_csv_records(records, INVENTORY).select(
            "record_id",
            "batch_id",
            is_valid.alias("accepted"),
            *[when(is_valid, col(name)).alias(name) for name in _FIELDS],
            "file_name",
            when(~is_valid, col("payload")).alias("payload"),
            "reason",
        )
    )
