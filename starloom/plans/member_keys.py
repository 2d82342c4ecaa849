"""Customer, product and store surrogate key lookups for the sales fact."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starloom.model.operational import CUSTOMER, PRODUCT, STORE
from starloom.model.star import CUSTOMER_DIM, PRODUCT_DIM, STORE_DIM, UNKNOWN_KEY
from starloom.model.tables import LONG, SourceTable, StoredTable, columns
from starloom.operators.joins import lookup, shuffle_if_large_files
from starloom.operators.surrogate_keys import (
    KeyChecksums,
    compute_key_checksums,
    get_key_stats,
    generate_surrogate_keys,
)
from starloom.plans.loading import IncrementalLoad
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.base import Source
from starloom.storage.keyed_table import KeyedTable
from starloom.storage.warehouse import Warehouse

# Maps each kind of dimension member to its source table and dimension. Sale lines hold the natural
# key in "<kind>_id", and the fact holds the surrogate key in "<kind>_sk".
MEMBER_TABLES = {
    "customer": (CUSTOMER, CUSTOMER_DIM),
    "product": (PRODUCT, PRODUCT_DIM),
    "store": (STORE, STORE_DIM),
}


class KeyOnlyDimension(IncrementalLoad):
    """Maps natural keys to the same surrogate keys that loading the full dimension would assign."""

    def __init__(self, warehouse: Warehouse, source_table: SourceTable):
        schema = columns(**{source_table.key: LONG}, surrogate_key=LONG)
        target = StoredTable(f"{source_table.name}_keys", schema, (source_table.key,))
        super().__init__(warehouse, target, [source_table])

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        (source_table,), existing = self.inputs, self.read()
        changelog = source.read(source_table, batch_ids)
        new_keys = generate_surrogate_keys(
            changelog,
            existing,
            source_table.key,
            after=get_key_stats(existing).highest_key,
        )
        new_rows = new_keys.withColumnRenamed("new_surrogate_key", "surrogate_key")
        self.table.upsert(new_rows, batch_ids, is_new=lit(True))


class MemberKeys:
    """Looks up surrogate keys, falling back to key-only tables for missing dimensions."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._dimensions = {
            kind: warehouse.table(table) for kind, (_, table) in MEMBER_TABLES.items()
        }
        self._stand_ins = {
            kind: KeyOnlyDimension(warehouse, source_table)
            for kind, (source_table, _) in MEMBER_TABLES.items()
        }

    def load_stand_ins(self, source: Source, batch_ids: list[int]) -> None:
        """Assign surrogate keys to new members of each kind that has no dimension table."""
        missing_kinds = [
            kind for kind, table in self._dimensions.items() if not table.exists()
        ]
        load_tasks = [
            partial(self._stand_ins[kind].load, source, batch_ids)
            for kind in missing_kinds
        ]
        run_in_parallel(self._spark, *load_tasks)

    def attach(self, lines: DataFrame) -> DataFrame:
        """Set the three surrogate keys on sale lines, using 0 for null or unknown members."""
        for kind in MEMBER_TABLES:
            keys = self._keys(kind)
            if kind == "customer":
                # An imported dimension may have several rows per customer; use the highest key.
                keys = keys.groupBy("id").agg(F.max("surrogate_key"))
            keys = shuffle_if_large_files(keys.toDF(f"{kind}_id", f"{kind}_sk"))
            lines = lookup(
                lines.drop(f"{kind}_sk"), keys, f"{kind}_id", spread_by="sale_id"
            )
        return lines.fillna(UNKNOWN_KEY, [f"{kind}_sk" for kind in MEMBER_TABLES])

    def check(self, previous: Mapping[str, KeyChecksums]) -> dict[str, KeyChecksums]:
        """Compute key checksums per dimension, comparable with the ``previous`` ones, if any."""

        def compute_checksums(kind: str) -> KeyChecksums:
            table = self._table(kind)
            return compute_key_checksums(
                table.read(), *table.key, previous[kind].highest_key if previous else 0
            )

        checksums = run_in_parallel(
            self._spark, *[partial(compute_checksums, kind) for kind in MEMBER_TABLES]
        )
        return dict(zip(MEMBER_TABLES, checksums, strict=True))

    def arrived_since(
        self, previous: Mapping[str, KeyChecksums]
    ) -> dict[str, DataFrame]:
        """Return the ids of members assigned keys since ``previous``, keyed by id column name."""
        is_new = {
            kind: col("surrogate_key") > previous[kind].highest_key
            for kind in MEMBER_TABLES
        }
        return {
            f"{kind}_id": self._keys(kind).where(is_new[kind]).select("id")
            for kind in MEMBER_TABLES
        }

    def _keys(self, kind: str) -> DataFrame:
        table = self._table(kind)
        return (
            table.read().select(*table.key, "surrogate_key").toDF("id", "surrogate_key")
        )

    def _table(self, kind: str) -> KeyedTable:
        dimension = self._dimensions[kind]
        return dimension if dimension.exists() else self._stand_ins[kind].table


def has_unknown_member() -> Column:
    """Return a predicate for sale lines with a non-null member id that matched no surrogate key."""
    conditions = (
        f"({kind}_id IS NOT NULL AND {kind}_sk = {UNKNOWN_KEY})"
        for kind in MEMBER_TABLES
    )
    return expr(" OR ".join(conditions))
