"""Data types, schema helpers and dataclasses for declaring tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

DEFAULT_TEXT_LIMIT = 80


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, deduplicating columns by name in order of first appearance."""
    return columns(
        **{column.name: column.dataType for schema in schemas for column in schema}
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A named table with a declared schema."""

    name: str
    schema: StructType

    def _require_columns(self, names: Iterable[str]) -> None:
        undeclared = sorted(set(names) - set(self.schema.names))
        if undeclared:
            raise ValueError(f"{self.name} does not declare the columns {undeclared}")


@dataclass(frozen=True, eq=False)
class StoredTable(Table):
    """A warehouse table with one row per key. Key columns are never null.

    ``rising`` lists columns whose values tend to increase over time. Files are sorted by them so
    that queries for recent values can skip older row groups. ``partitioned_by`` lists
    low-cardinality partition columns, with separate directories for each value.
    """

    key: tuple[str, ...]
    rising: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError(f"{self.name} needs a key")
        self._require_columns([*self.key, *self.rising, *self.partitioned_by])


@dataclass(frozen=True)
class ForeignKey:
    """A column that references ``target_column`` in the ``target`` table."""

    column: str
    target: SourceTable
    target_column: str


@dataclass(frozen=True, eq=False)
class SourceTable(Table):
    """The change log of an operational table: one row per insert or update of a key.

    A key's current row has the highest ``batch_id``, with ties broken by the latest ``updated_at``.
    Rows with the same key, batch and update time are duplicates.
    """

    system: str
    key: str
    inserted_at: str
    updated_at: str
    parent: ForeignKey | None = None
    links: tuple[ForeignKey, ...] = ()
    text_limits: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        fk_cols = [fk.column for fk in (self.parent, *self.links) if fk]
        self._require_columns(
            [
                self.key,
                self.inserted_at,
                self.updated_at,
                "batch_id",
                *fk_cols,
                *self.text_limits,
            ]
        )

    @property
    def payload_fields(self) -> list[StructField]:
        """The fields supplied by the source system (all except ``batch_id``)."""
        return [column for column in self.schema if column.name != "batch_id"]

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length of each string column."""
        return {
            column.name: self.text_limits.get(column.name, DEFAULT_TEXT_LIMIT)
            for column in self.schema
            if column.dataType == TEXT
        }
