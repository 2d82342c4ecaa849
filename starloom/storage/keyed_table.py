"""Parquet tables with atomic upserts."""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, regexp_extract

from starloom.model.tables import BOOLEAN, LONG, StoredTable, columns, merge_schemas
from starloom.operators.frames import conform_to_schema, empty_frame
from starloom.operators.joins import (
    lookup,
    semi_join,
    build_range_filters,
    shuffle_if_many_rows,
)
from starloom.runtime.files import Folder
from starloom.storage import RowSanitizer, find_compaction_start, unscreened
from starloom.storage.commit_log import CommitLog

# Each layer adds read overhead, so small layers are compacted once this limit is exceeded.
MAX_LAYERS = 24

# A write may be partitioned into layers by batch and by whether the keys are new to the table.
_PARTITION_SCHEMA = columns(_batch=LONG, _new=BOOLEAN)
_NEW_KEYS_PARTITION = "/_new=true"


class BatchOrderError(ValueError):
    """A batch arrived after one with a higher ID had been applied."""


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table.

    Attributes:
        number: The commit number; 0 before the table is created.
        layers: The data folders, oldest first.
        batches: The IDs of the applied load batches.
        earlier: The version number from before the latest batch was applied.
        reports: The reports of the loads since the ``earlier`` version.
        progress: The last committed micro-batch ID, or -1 if no streaming job writes to the table.
        notes: Additional metadata that the load commits with the rows.
        rewritten: A mapping from rewritten folders to their replacements, applied to all versions.
    """

    number: int = 0
    layers: Sequence[str] = ()
    batches: Sequence[int] = ()
    earlier: int = 0
    reports: Sequence[dict] = ()
    progress: int = -1
    notes: Mapping[str, Any] = dataclasses.field(default_factory=dict)
    rewritten: Mapping[str, str] = dataclasses.field(default_factory=dict)


@dataclasses.dataclass(frozen=True)
class BatchLayers:
    """Written but uncommitted changes: their rows, and the layers of each batch."""

    rows: DataFrame
    layers: dict[int, list[str]]


class KeyedTable:
    """A keyed merge-on-read table: a base layer of Parquet files plus layers of changed rows.

    An upsert writes only the changed rows, so its cost scales with the size of the change rather
    than the table. Rows and their load metadata are published in a single commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declaration: StoredTable,
        screen: RowSanitizer = unscreened,
    ):
        self.spark = spark
        self.declaration = declaration
        self.key = list(declaration.key)
        self._screen = screen
        self._folder = Folder(spark, path)
        self._log = CommitLog(Folder(spark, self._folder.url("commits")))
        self._layout = merge_schemas(
            [declaration.schema, columns(_layer=LONG, _removed=BOOLEAN)]
        )

    def head(self) -> TableVersion:
        """Return the latest version."""
        return self._recorded(self._log.last_number())

    def version(self, number: int) -> TableVersion:
        """Return the given version, with rewritten layers resolved to their current paths."""
        version = self._recorded(number)
        rewritten = self.head().rewritten
        return dataclasses.replace(
            version,
            layers=_remap_layer_paths(version.layers, rewritten),
            rewritten=rewritten,
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.last_number() > 0

    def before_batch(self, batch_id: int) -> TableVersion:
        """Return the latest version without this batch or any higher one, to read or build on."""
        version = next(
            v for v in self._history() if not v.batches or v.batches[-1] < batch_id
        )
        if list(version.batches) != [
            batch for batch in self.head().batches if batch < batch_id
        ]:
            name = self.declaration.name
            raise LookupError(
                f"{name} took batch {batch_id} in one commit with earlier ones"
            )
        return version

    def reports(self) -> list[dict]:
        """Return the load reports of all applied batches, oldest first."""
        return [
            report
            for version in list(self._history())[::-1]
            for report in version.reports
        ]

    def pending(self, batch_ids: Iterable[int]) -> list[int]:
        """Return the given batch IDs that have not been applied yet, in ascending order."""
        applied = self.head().batches
        pending = sorted(set(batch_ids) - set(applied))
        if pending and applied and pending[0] < applied[-1]:
            raise BatchOrderError(
                f"{self.declaration.name} cannot take batch {pending[0]} after batch {applied[-1]}"
            )
        return pending

    def read(
        self,
        version: TableVersion | None = None,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a version (the latest by default), optionally filtered by ``keep``."""
        return self._read((version or self.head()).layers, keep, lit(True))

    def read_matching(
        self,
        other_df: DataFrame,
        on: Sequence[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Semi-join the table with ``other_df`` on the ``on`` columns (the table key by default).

        The value range of ``other_df`` in each ``rising`` join column is pushed down to the scans.
        """
        on, layers = on or self.key, (version or self.head()).layers
        range_columns = [
            name for name in self.declaration.rising if name in on and layers
        ]
        row_filter = key_filter = lit(True)
        for name, in_range in build_range_filters(other_df, range_columns).items():
            row_filter &= in_range
            key_filter &= in_range if name in self.key else True
        may_be_skewed = not set(on).issuperset(self.key)
        keys_df = shuffle_if_many_rows(other_df.select(*on)) if layers else other_df
        return self._read(
            layers,
            lambda df: semi_join(df.where(row_filter), keys_df, on, may_be_skewed),
            key_filter,
        )

    def written_since(self, number: int) -> DataFrame:
        """Return the rows inserted or updated after the given version number."""
        is_newer = col("_layer") > number
        may_replace = col("_layer") > number + 1
        return self._read(
            self.head().layers, lambda df: df.where(is_newer), may_replace
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(TableVersion())

    def reset(self) -> None:
        """Truncate the table and clear its record of applied batches."""
        self.commit(self.version(0), after=self.head())

    def replace(
        self, df: DataFrame, batches: Sequence[int] = (), progress: int = -1
    ) -> None:
        """Overwrite the table's contents with ``df``."""
        head = self.head()
        empty_base = TableVersion(head.number, rewritten=head.rewritten)
        self.commit(
            empty_base,
            self._write(_with_layer_metadata(df, head)),
            batches,
            progress=progress,
        )

    def upsert(
        self,
        df: DataFrame,
        batches: Sequence[int] = (),
        reports: Sequence[dict] = (),
        progress: int | None = None,
        remove: Column | None = None,
        is_new: Column | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert rows by key and commit them with their load metadata.

        Rows matching ``remove`` are deleted. ``is_new`` may flag rows whose key is guaranteed not
        to be in the table, which makes them as cheap to read as the base layer.
        """
        head = self.head()
        tagged_df = _with_layer_metadata(
            df, head, remove, is_new if head.layers else None
        )
        self.commit(head, self._write(tagged_df), batches, reports, progress, notes)
        self.compact()

    def write_batches(
        self, df: DataFrame, batches: Sequence[int], is_new: Column
    ) -> BatchLayers:
        """Write the changes of several batches in one job, to :meth:`commit` them one by one.

        ``df`` holds a key's rows as of each ``batch_id`` that changes it. ``batches`` must be in
        ascending order.
        """
        head, folder = self.head(), self._new_folder()
        offset = array_position(
            lit(list(batches)).cast("array<bigint>"), col("batch_id")
        )
        tagged_df = _with_layer_metadata(df, head, is_new=is_new).withColumn(
            "_layer", offset + head.number
        )
        layers = self._write(tagged_df.withColumn("_batch", col("batch_id")), folder)
        schema = merge_schemas([self._layout, _PARTITION_SCHEMA])
        written_df = self.spark.read.schema(schema).parquet(self._folder.url(folder))
        return BatchLayers(
            written_df.withColumnsRenamed({"_batch": "batch_id", "_new": "is_new"}),
            {
                b: [layer for layer in layers if f"/_batch={b}/" in layer]
                for b in batches
            },
        )

    def commit(
        self,
        base: TableVersion,
        layers: Sequence[str] = (),
        batches: Sequence[int] = (),
        reports: Sequence[dict] = (),
        progress: int | None = None,
        notes: Mapping[str, Any] | None = None,
        after: TableVersion | None = None,
    ) -> TableVersion:
        """Publish a version that adds written layers and their load metadata to ``base``.

        If ``base`` is not the latest version, pass the latest as ``after``. Reports passed without
        batches replace the most recent reports.
        """
        version = dataclasses.replace(
            base,
            number=(after or base).number + 1,
            layers=[*base.layers, *layers],
            batches=sorted([*base.batches, *batches]),
            earlier=base.number if batches else base.earlier,
            reports=list(reports if reports or batches else base.reports),
            progress=base.progress if progress is None else progress,
            notes={**base.notes, **(notes or {})},
        )
        record = {
            "schema": self.declaration.schema.simpleString(),
            "key": self.key,
            "version": dataclasses.asdict(version),
        }
        self._log.write(version.number, record)
        return version

    def note(self, **notes: Any) -> None:
        """Record notes in a metadata-only commit."""
        self.commit(self.head(), notes=notes)

    def compact(self, max_layers: int = MAX_LAYERS) -> TableVersion:
        """Compact small, recent layers if there are too many, and return the latest version.

        Large layers are rewritten only if needed to get the table down to ``max_layers``.
        """
        head = self.head()
        if len(head.layers) <= max_layers:
            return head
        layer_groups = [
            list(layers) for _, layers in groupby(head.layers, _layer_folder)
        ]
        sizes = [sum(map(self._folder.size, layers)) for layers in layer_groups]
        num_retained = sum(
            map(len, layer_groups[: max(find_compaction_start(sizes), 0)])
        )
        retained = head.layers[: max(min(num_retained, max_layers - 2), 0)]
        merged_df = self._standing(
            head.layers[len(retained) :], lambda df: df, lit(True), bool(retained)
        )
        compacted = self._write(
            merged_df if retained else merged_df.where("NOT _removed")
        )
        return self.commit(dataclasses.replace(head, layers=retained), compacted)

    def rewrite(self, filter_affected: Callable[[DataFrame], DataFrame]) -> None:
        """Re-sanitize the folders with rows selected by ``filter_affected``, in all versions."""
        head, layers = self.head(), self._layers_of(self._history())
        if not layers:
            return
        df = self._scan(layers, col("_metadata.file_path").alias("_file"))
        folders_df = (
            filter_affected(df)
            .select(regexp_extract("_file", r".*/(data/[^/]+)/", 1))
            .distinct()
        )
        replacements = {name: self._new_folder() for (name,) in folders_df.collect()}
        for old, new in replacements.items():
            sample_layer = next(
                layer for layer in layers if _layer_folder(layer) == old
            )
            layer_fields = [
                field
                for field in _PARTITION_SCHEMA
                if f"/{field.name}=" in sample_layer
            ]
            reader = self.spark.read.schema(merge_schemas([self._layout, layer_fields]))
            self._write(reader.parquet(self._folder.url(old)), new)
        if replacements:
            rewritten = {
                old: replacements.get(new, new) for old, new in head.rewritten.items()
            } | replacements
            layers = _remap_layer_paths(head.layers, replacements)
            self.commit(dataclasses.replace(head, layers=layers, rewritten=rewritten))

    def unused_folders(self, versions_kept: int | None = None) -> list[str]:
        """List the data folders that no retained version references, for a retention job to delete.

        Retains the latest ``versions_kept`` versions or, by default, the latest version and the one
        before each batch. Call only while no job is writing to the table, as uncommitted folders
        are listed too.
        """
        if versions_kept is not None and versions_kept < 1:
            raise ValueError("the newest version must be kept")
        latest_numbers = range(self.head().number, 0, -1)[:versions_kept]
        retained = (
            self._history()
            if versions_kept is None
            else map(self.version, latest_numbers)
        )
        referenced = set(map(_layer_folder, self._layers_of(retained)))
        return [
            self._folder.url(n)
            for n in self._folder.walk("data", depth=1)
            if n not in referenced
        ]

    def _recorded(self, number: int) -> TableVersion:
        return (
            TableVersion(**self._log.read(number)["version"])
            if number
            else TableVersion()
        )

    def _history(self) -> Iterator[TableVersion]:
        """Yield versions from the latest back to the empty table, following ``earlier`` links."""
        yield (version := self.head())
        while version.number:
            yield (version := self.version(version.earlier))

    def _layers_of(self, versions: Iterable[TableVersion]) -> list[str]:
        layers = {layer for version in versions for layer in version.layers}
        return sorted(filter(self._folder.exists, layers))

    def _read(
        self, layers: Sequence[str], keep: Callable, key_filter: Column
    ) -> DataFrame:
        latest_df = self._standing(
            layers, lambda df: keep(df.where("NOT _removed")), key_filter
        )
        return latest_df.select(*self.declaration.schema.names)

    def _standing(
        self,
        layers: Sequence[str],
        keep: Callable,
        key_filter: Column,
        include_new_flag: bool = False,
    ) -> DataFrame:
        """Return the rows whose key is not superseded by a later layer.

        The anti-join runs after the ``keep`` filter and uses only the keys of rows that may
        replace an earlier row.
        """
        if not layers:
            return keep(empty_frame(self.spark, self._layout))
        is_new = (
            col("_metadata.file_path").contains(f"{_NEW_KEYS_PARTITION}/").alias("_new")
        )
        df = keep(self._scan(layers, *[is_new] * include_new_flag))
        update_layers = [
            layer for layer in layers[1:] if not layer.endswith(_NEW_KEYS_PARTITION)
        ]
        if not update_layers:
            return df
        updates_df = (
            self._scan(update_layers)
            .where(key_filter)
            .selectExpr(*self.key, "_layer AS _later")
        )
        updates_df = shuffle_if_many_rows(updates_df)
        is_superseded = expr("_layer < _later")
        return lookup(
            df, updates_df, self.key, "left_anti", is_superseded, may_be_hot=False
        )

    def _scan(self, layers: Sequence[str], *extra_cols: Column) -> DataFrame:
        reader = self.spark.read.schema(self._layout)
        if self.declaration.partitioned_by:
            reader = reader.option("basePath", self._folder.url("data"))
        return reader.parquet(*map(self._folder.url, layers)).select(
            *self._layout.names, *extra_cols
        )

    def _new_folder(self) -> str:
        # Partition discovery across several folders works only if they are partitions themselves.
        return f"data/{'layer=x' if self.declaration.partitioned_by else ''}{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, folder: str | None = None) -> list[str]:
        """Write tagged rows as a single layer, or as one per ``_batch`` and ``_new`` value."""
        folder = folder or self._new_folder()
        declaration = self.declaration
        if declaration.partitioned_by and "_new" not in df.columns:
            # Partition folders must be at the same depth in all layers.
            df = df.withColumn("_new", lit(False))
        layer_fields = [
            field for field in _PARTITION_SCHEMA if field.name in df.columns
        ]
        output_df = self._screen(
            declaration,
            conform_to_schema(df, merge_schemas([self._layout, layer_fields])),
        )
        partition_columns = [
            *(field.name for field in layer_fields),
            *declaration.partitioned_by,
        ]
        if declaration.rising:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *declaration.rising
            )
        output_df.write.parquet(self._folder.url(folder), partitionBy=partition_columns)
        # Spark does not create folders for empty partitions.
        is_empty = partition_columns and not self._folder.walk(folder, depth=1)
        return (
            [] if is_empty else self._folder.walk(folder, depth=len(layer_fields))[::-1]
        )


def _with_layer_metadata(
    df: DataFrame,
    head: TableVersion,
    remove: Column | None = None,
    is_new: Column | None = None,
) -> DataFrame:
    is_removed = lit(False) if remove is None else remove.eqNullSafe(True)
    new_flag = {} if is_new is None else {"_new": is_new.eqNullSafe(True)}
    return df.withColumns(
        {"_layer": lit(head.number + 1), "_removed": is_removed, **new_flag}
    )


def _layer_folder(layer: str) -> str:
    return "/".join(layer.split("/")[:2])


def _remap_layer_paths(
    layers: Sequence[str], replacements: Mapping[str, str]
) -> list[str]:
    return [
        layer.replace(old := _layer_folder(layer), replacements.get(old, old))
        for layer in layers
    ]
