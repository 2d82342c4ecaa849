"""Gzip Parquet storage for staged and quarantined rows, partitioned by table, batch and origin."""

import dataclasses
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from starloom.model.tables import TEXT, Table, columns, merge_schemas
from starloom.operators.frames import conform_to_schema, empty_frame
from starloom.runtime.files import Folder
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.base import RowCounts
from starloom.storage import RowSanitizer, find_compaction_start, unscreened
from starloom.storage.commit_log import CommitLog

# The origin of rows extracted from a source table. Each feed writes under its own origin.
EXTRACT_ORIGIN = "extract"

# Every Nth commit is a full snapshot of the store, which bounds log replay for readers.
COMMITS_PER_SNAPSHOT = 16

# Each streaming micro-batch adds a part. Small parts are compacted once a slot reaches this limit.
MAX_PARTS_PER_SLOT = 16


class Slot(NamedTuple):
    """A logical partition identified by table, batch and origin. It is replaced as a unit."""

    table: str
    batch_id: int
    origin: str = EXTRACT_ORIGIN


class Part(NamedTuple):
    """The files written to one slot by one delivery."""

    table: str
    batch_id: int
    origin: str
    row_count: int
    delivery: str

    @property
    def slot(self) -> Slot:
        """The slot that the files belong to."""
        return Slot(self.table, self.batch_id, self.origin)

    @property
    def folder(self) -> str:
        """The relative path of the files once the delivery is published."""
        return f"data/{self.delivery}/table={self.table}/batch={self.batch_id}/origin={self.origin}"


@dataclasses.dataclass(frozen=True)
class Delivery:
    """An uncommitted write to one or more tables."""

    name: str
    commit_number: int
    tables: list[str]
    parts: list[Part]

    @property
    def row_counts(self) -> RowCounts:
        """The row counts of the written files, per table and batch."""
        return _sum_row_counts(self.parts)


class BatchStore:
    """Stores batches of rows through atomic deliveries.

    A delivery is written to a draft folder, moved into place with a single rename and then recorded
    in the commit log, along with the slots whose earlier files it supersedes. Each slot belongs to
    one origin, so extracts and feeds never overwrite each other's data.
    """

    def __init__(
        self, spark: SparkSession, path: str, screen: RowSanitizer = unscreened
    ):
        self.spark = spark
        self.screen = screen
        self._folder = Folder(spark, path)
        self._log = CommitLog(Folder(spark, self._folder.url("commits")))

    def write(
        self, dfs: Mapping[Table, DataFrame], origin: str | None = EXTRACT_ORIGIN
    ) -> Delivery:
        """Write the tables in parallel and count the written rows, without publishing them.

        If ``origin`` is None, each DataFrame must have its own ``origin`` column.
        """
        name = uuid.uuid4().hex
        commit_number = self.last_commit() + 1
        draft_url = self._folder.url(f"drafts/{name}")
        run_in_parallel(
            self.spark,
            *[partial(self._write, draft_url, origin, *item) for item in dfs.items()],
        )
        schema = "batch_id long, table string, batch long, origin string"
        grouped = (
            self.spark.read.schema(schema)
            .parquet(draft_url)
            .groupBy("table", "batch", "origin")
        )
        parts = [Part(*row, name) for row in sorted(grouped.count().collect())]
        return Delivery(name, commit_number, [table.name for table in dfs], parts)

    def publish(
        self,
        delivery: Delivery,
        supersedes: Iterable[Slot | Part] = (),
        marks: Mapping[Slot, str] | None = None,
        progress: int = -1,
    ) -> None:
        """Commit a delivery. Fails if another one was published since this one started.

        Args:
            delivery: The result of :meth:`write`.
            supersedes: The slots and individual parts that the delivery replaces.
            marks: Fingerprints of the source state that the given slots now reflect.
            progress: The ID of the micro-batch that produced the delivery, if any.
        """
        supersedes = set(supersedes)
        current_parts = self._contents().parts
        cleared_marks = {slot: None for slot in supersedes if isinstance(slot, Slot)}
        self._folder.publish(f"drafts/{delivery.name}", f"data/{delivery.name}")
        self._commit(
            delivery.commit_number,
            _Contents(
                set(delivery.tables), delivery.parts, cleared_marks | dict(marks or {})
            ),
            dropped=[
                part
                for part in current_parts
                if part in supersedes or part.slot in supersedes
            ],
            progress=progress,
        )

    def replace(
        self,
        dfs: Mapping[Table, DataFrame],
        batch_ids: Sequence[int],
        origin: str = EXTRACT_ORIGIN,
    ) -> RowCounts:
        """Overwrite the origin's data for the given tables and batches."""
        delivery = self.write(dfs, origin)
        self.publish(
            delivery, [Slot(table.name, b, origin) for table in dfs for b in batch_ids]
        )
        return delivery.row_counts

    def rewrite(self, table: Table, parts: Sequence[Part]) -> None:
        """Rewrite the given parts to new files, reapplying the sanitizer."""
        if parts:
            df = self.read_parts(table, parts, origins=True)
            self.publish(self.write({table: df}, origin=None), parts)

    def mark(self, marks: Mapping[Slot, str]) -> None:
        """Record fingerprints of the source state that the given slots reflect."""
        if marks:
            self._commit(self.last_commit() + 1, _Contents(set(), [], dict(marks)))

    def read(self, table: Table, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read a table with its declared schema, listing only the requested batches' files."""
        return self.read_parts(table, self.parts([table], batch_ids))

    def read_parts(
        self, table: Table, parts: Iterable[Part], origins: bool = False
    ) -> DataFrame:
        """Read the parts that belong to the table, optionally adding an ``origin`` column."""
        paths = [
            self._folder.url(part.folder) for part in parts if part.table == table.name
        ]
        if not paths:
            return empty_frame(
                self.spark, _schema_with_origin(table) if origins else table.schema
            )
        df = self.spark.read.schema(table.schema).parquet(*paths)
        origin = regexp_extract("_metadata.file_path", "/origin=([^/]+)/[^/]+$", 1)
        return df.withColumn("origin", origin) if origins else df

    def read_stream(self, tables: Sequence[Table]) -> DataFrame:
        """Read all deliveries of the tables as one stream, tagged with a ``source_table`` column.

        A single listing covers all tables, so micro-batches contain complete deliveries on any file
        system with atomic folder renames. Superseded deliveries are included.
        """
        names = ",".join(table.name for table in tables)
        schema = merge_schemas(table.schema for table in tables)
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        table_name = regexp_extract(
            "_metadata.file_path", r"/table=(\w+)(/[^/]+){3}$", 1
        )
        df = reader.parquet(self._folder.url(f"data/*/table={{{names}}}"))
        return df.select(table_name.alias("source_table"), "*")

    def parts(
        self,
        tables: Sequence[Table],
        batch_ids: Sequence[int] | None = None,
        as_of: int | None = None,
    ) -> list[Part]:
        """Return the tables' parts as of a commit (the latest by default), oldest first."""
        names = {table.name for table in tables}
        return [
            part
            for part in self._contents(as_of).parts
            if part.table in names and (batch_ids is None or part.batch_id in batch_ids)
        ]

    def changed_parts(
        self, tables: Sequence[Table], since: int, until: int
    ) -> list[Part]:
        """Return the parts added or removed between two commits."""
        return sorted(
            set(self.parts(tables, as_of=since)) ^ set(self.parts(tables, as_of=until))
        )

    def piled_up(self, origin: str) -> list[Part]:
        """Return an origin's small parts in full slots, for its next delivery to compact."""
        parts_by_slot = defaultdict(list)
        for part in self._contents().parts:
            if part.origin == origin:
                parts_by_slot[part.slot].append(part)
        full_slots = (
            parts
            for parts in parts_by_slot.values()
            if len(parts) >= MAX_PARTS_PER_SLOT
        )
        return [
            part
            for parts in full_slots
            for part in parts[
                find_compaction_start([part.row_count for part in parts]) :
            ]
        ]

    def has_files(self, parts: Iterable[Part]) -> bool:
        """Return whether all the parts exist. A retention job may have deleted superseded ones."""
        return all(self._folder.exists(part.folder) for part in parts)

    def row_counts(self, tables: Sequence[Table]) -> RowCounts:
        """Return row counts per table and batch, using only the commit log."""
        return _sum_row_counts(self.parts(tables))

    def knows(self, table: Table) -> bool:
        """Return whether the table was ever delivered, even with no rows."""
        return table.name in self._contents().tables

    def marks(self) -> dict[Slot, str | None]:
        """Map each fully delivered slot, even an empty one, to its source fingerprint or None."""
        return self._contents().marks

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there is none."""
        return self._log.last_number()

    def last_delivery(self) -> int:
        """Return the commit number of the latest delivery, or 0 if there is none."""
        number = self.last_commit()
        return self._log.read(number)["last_delivery"] if number else 0

    def progress(self) -> int:
        """Return the last committed micro-batch ID, or -1 if there is none."""
        number = self.last_commit()
        return self._log.read(number)["progress"] if number else -1

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and abandoned deliveries, for a retention job to delete.

        Call only while no job is writing to the store, as in-progress deliveries are listed too.
        """
        referenced = {part.folder for part in self._contents().parts}
        all_folders = [
            *self._folder.walk("data", depth=4),
            *self._folder.walk("drafts", depth=1),
        ]
        return [
            self._folder.url(name) for name in all_folders if name not in referenced
        ]

    def _write(
        self, draft_url: str, origin: str | None, table: Table, df: DataFrame
    ) -> None:
        df = df.withColumn("origin", lit(origin)) if origin else df
        df = self.screen(table, conform_to_schema(df, _schema_with_origin(table)))
        # Partition by a copy so batch_id stays in the files and each can be read on its own.
        df.withColumn("batch", col("batch_id")).write.parquet(
            f"{draft_url}/table={table.name}",
            partitionBy=["batch", "origin"],
            compression="gzip",
        )

    def _commit(
        self,
        number: int,
        added: "_Contents",
        dropped: Sequence[Part] = (),
        progress: int = -1,
    ) -> None:
        record = added.as_record(dropped)
        if number % COMMITS_PER_SNAPSHOT == 0:
            record = self._contents(number - 1).after(record).as_record()
        record["progress"] = max(progress, self.progress())
        record["last_delivery"] = number if added.tables else self.last_delivery()
        self._log.write(number, record)

    def _contents(self, as_of: int | None = None) -> "_Contents":
        last = self.last_commit() if as_of is None else as_of
        contents = _Contents(set(), [], {})
        for number in range(max(last - last % COMMITS_PER_SNAPSHOT, 1), last + 1):
            contents = contents.after(self._log.read(number))
        return contents


class _Contents(NamedTuple):
    """A full snapshot of a store, or the additions made by one commit."""

    tables: set[str]
    parts: list[Part]
    marks: dict[Slot, str | None]

    def as_record(self, dropped: Sequence[Part] = ()) -> dict:
        marks = [[*slot, mark] for slot, mark in self.marks.items()]
        return dict(
            tables=sorted(self.tables), parts=self.parts, marks=marks, dropped=dropped
        )

    def after(self, record: dict) -> "_Contents":
        dropped = {Part(*part) for part in record["dropped"]}
        remaining_parts = [part for part in self.parts if part not in dropped]
        return _Contents(
            self.tables | set(record["tables"]),
            [*remaining_parts, *(Part(*part) for part in record["parts"])],
            self.marks | {Slot(*slot): mark for *slot, mark in record["marks"]},
        )


def _schema_with_origin(table: Table) -> StructType:
    return merge_schemas([table.schema, columns(origin=TEXT)])


def _sum_row_counts(parts: Iterable[Part]) -> RowCounts:
    counts = Counter()
    for part in parts:
        counts[part.table, part.batch_id] += part.row_count
    return dict(counts)
