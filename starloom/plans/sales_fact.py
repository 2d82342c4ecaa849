"""Sales fact table for both channels, with support for corrections and late-arriving rows."""

import dataclasses
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from starloom.functions.dates import date_key
from starloom.model.operational import (
    CUSTOMER,
    ORDER,
    ORDER_LINE,
    PRODUCT,
    STORE,
    POS_LINE,
)
from starloom.model.star import SALES_FACT, UNKNOWN_KEY
from starloom.model.tables import BOOLEAN, DATE, LONG, TEXT, columns, merge_schemas
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup, shuffle_if_large_files
from starloom.operators.surrogate_keys import KeyChecksums
from starloom.plans.loading import IncrementalLoad
from starloom.plans.member_keys import MemberKeys, has_unknown_member
from starloom.plans.sale_context import CardHolders, OrderHeaders
from starloom.plans.sale_lines import (
    SALE_COLUMNS,
    STORE_CHANNEL,
    WEB_CHANNEL,
    standard_order_lines,
    standard_till_lines,
)
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.keyed_table import TableVersion
from starloom.storage.warehouse import Warehouse

# Line statuses: included in the fact, held until its order arrives, or part of a cancelled order.
LOADED = "loaded"
HELD = "held"
CANCELLED = "cancelled"

# Fact rows plus their status and the natural keys needed to re-resolve their surrogate keys.
# The few lines with a missing order, card holder or dimension member are partitioned separately.
FACT_LINES = dataclasses.replace(
    SALES_FACT,
    schema=merge_schemas(
        [
            SALES_FACT.schema,
            columns(sale_date=DATE, customer_id=LONG, product_id=LONG, store_id=LONG),
            columns(loyalty_number=LONG, status=TEXT, is_waiting=BOOLEAN),
        ]
    ),
    rising=("channel", "sale_id", "order_id", "loyalty_number"),
    partitioned_by=("channel", "is_waiting"),
)

_LINE_STANDARDIZERS = {ORDER_LINE: standard_order_lines, POS_LINE: standard_till_lines}

# Columns derived from other tables, which can change even when the source line does not.
_DERIVED_COLUMNS = (
    "status",
    "sale_date",
    "customer_id",
    "customer_sk",
    "product_sk",
    "store_sk",
)


class SalesFact(IncrementalLoad):
    """Incremental load of the sales fact. Any dimensions in the warehouse must be loaded first.

    A load writes the incoming lines and rewrites only the existing lines affected by a revised or
    late-arriving order, a changed loyalty card holder, or a late-arriving dimension member. Each
    load records checksums of the dimension keys, so the next load can detect a rebuilt dimension
    and re-resolve every line.
    """

    def __init__(self, warehouse: Warehouse):
        inputs = [ORDER, ORDER_LINE, POS_LINE, CUSTOMER, PRODUCT, STORE]
        super().__init__(warehouse, FACT_LINES, inputs)
        self._keys = MemberKeys(warehouse)
        self.orders = OrderHeaders(warehouse)
        self.cards = CardHolders(warehouse)

    def visible(self, df: DataFrame) -> DataFrame:
        """Return one fact row per loaded line. A missing date or dimension member has key 0."""
        return df.where(col("status") == LOADED).select(*SALES_FACT.schema.names)

    def sale_lines(self) -> DataFrame:
        """Return the fact with natural instead of surrogate keys, for the analytics functions."""
        return self.lines(LOADED).select(*SALE_COLUMNS)

    def lines(self, status: str) -> DataFrame:
        """Return all columns of the stored lines with the given status."""
        return self.table.read().where(col("status") == status)

    def pending(
        self, source: Source, batch_ids: Sequence[int] | None = None
    ) -> list[int]:
        """Return pending batch ids, including any whose orders an interrupted load committed."""
        candidate_ids = (
            None
            if batch_ids is None
            else [*batch_ids, *self.orders.table.head().batches]
        )
        return super().pending(source, candidate_ids)

    def corrected_lines(
        self,
        source: Source,
        batch_ids: Sequence[int],
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Return the existing lines that the given batches update."""
        return union_all(
            self.table.read_matching(
                standardize(source.read(table, batch_ids)), version=version
            )
            for table, standardize in _LINE_STANDARDIZERS.items()
        )

    def _is_stale(self) -> bool:
        saved_checksums = self._noted_keys()
        if (
            saved_checksums
            and self.table.head().notes["cards"] != self.cards.table.head().number
        ):
            return True
        checksums = self._keys.check(saved_checksums) if saved_checksums else {}
        return any(
            checksums[dim].checksum != saved_checksums[dim].checksum
            for dim in saved_checksums
        )

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        run_in_parallel(
            self.spark,
            lambda: self._keys.load_stand_ins(source, batch_ids),
            lambda: self.orders.load(source, batch_ids),
            lambda: self.cards.load(source, batch_ids),
        )
        saved_checksums = self._noted_keys()
        checksums = self._keys.check(saved_checksums)
        metadata = {
            "keys": checksums,
            "orders": self.orders.table.head().number,
            "cards": self.cards.table.head().number,
        }
        lines = union_all(
            fn(source.current(t, batch_ids)) for t, fn in _LINE_STANDARDIZERS.items()
        )
        if not saved_checksums:
            self.table.upsert(self._resolved(lines), batch_ids, notes=metadata)
            return

        rekeyed = any(
            checksums[dim].earlier_checksum != saved_checksums[dim].checksum
            for dim in saved_checksums
        )
        corrected_keys, affected = run_in_parallel(
            self.spark,
            lambda: materialize(
                self.corrected_lines(source, batch_ids).select(*self.table.key)
            ),
            (
                self.table.read
                if rekeyed
                else lambda: materialize(self._affected_lines(saved_checksums))
            ),
        )
        changes = self._changes(lines, corrected_keys, affected)
        self.table.upsert(
            changes, batch_ids, is_new=isnull("is_stored"), notes=metadata
        )

    def _changes(
        self, incoming: DataFrame, corrected_keys: DataFrame, affected: DataFrame
    ) -> DataFrame:
        """Resolve and return incoming lines, plus ``affected`` lines whose derived columns change.

        ``corrected_keys`` identifies the existing lines that are replaced by incoming ones.
        """
        key = self.table.key
        is_stored = lit(True).alias("is_stored")
        derived = struct(*_DERIVED_COLUMNS)
        to_reprocess = affected.join(
            shuffle_if_large_files(corrected_keys), key, "left_anti"
        )
        lines = [
            incoming.join(
                shuffle_if_large_files(corrected_keys.select(*key, is_stored)),
                key,
                "left",
            ),
            to_reprocess.select("*", is_stored, derived.alias("before")),
        ]
        return self._resolved(union_all(lines)).where(
            ~derived.eqNullSafe(col("before"))
        )

    def _noted_keys(self) -> dict[str, KeyChecksums]:
        """Return the dimension key checksums saved by the last load; empty before the first load."""
        return {
            dim: KeyChecksums(*v)
            for dim, v in self.table.head().notes.get("keys", {}).items()
        }

    def _affected_lines(self, saved_checksums: Mapping[str, KeyChecksums]) -> DataFrame:
        """Return existing lines whose order or card was revised or whose missing lookup arrived."""
        metadata = self.table.head().notes
        orders = self.orders.table.written_since(metadata["orders"])
        cards = self.cards.table.written_since(metadata["cards"])

        def read_revised_lines(
            lookup_df: DataFrame, channel: str, join_key: str
        ) -> DataFrame:
            keys = lookup_df.where("is_revised").select(
                lit(channel).alias("channel"), join_key
            )
            return self.table.read_matching(materialize(keys), on=["channel", join_key])

        new_ids_by_column = {
            "order_id": orders.select("order_id"),
            "loyalty_number": cards.select("loyalty_number"),
            **self._keys.arrived_since(saved_checksums),
        }
        affected_dfs = run_in_parallel(
            self.spark,
            partial(read_revised_lines, orders, WEB_CHANNEL, "order_id"),
            partial(read_revised_lines, cards, STORE_CHANNEL, "loyalty_number"),
            partial(self._awaiting, new_ids_by_column),
        )
        return union_all(affected_dfs).distinct()

    def _awaiting(self, new_ids_by_column: Mapping[str, DataFrame]) -> DataFrame:
        """Return the unresolved lines that match a newly arrived id in any of the given columns."""
        new_ids = materialize(
            union_all(
                ids.toDF("id").withColumn("of", lit(name))
                for name, ids in new_ids_by_column.items()
            )
        )

        def filter_matching_lines(lines: DataFrame) -> DataFrame:
            unresolved = lines.where("is_waiting")
            for name in new_ids_by_column:
                ids = new_ids.where(col("of") == name).toDF(name, f"new_{name}")
                unresolved = lookup(
                    unresolved, shuffle_if_large_files(ids), name, spread_by="sale_id"
                )
            has_match = coalesce(
                *[f"new_{name}" for name in new_ids_by_column]
            ).isNotNull()
            return unresolved.where(has_match).select(*lines.columns)

        return self.table.read(keep=filter_matching_lines)

    def _resolved(self, lines: DataFrame) -> DataFrame:
        """Resolve each line's status, date, customer and surrogate keys from current lookups."""
        status = when(isnull("is_cancelled"), HELD).when(col("is_cancelled"), CANCELLED)
        orders = shuffle_if_large_files(self.orders.read())
        cards = shuffle_if_large_files(self.cards.read())
        web_lines = lines.where(col("channel") == WEB_CHANNEL).drop(
            "customer_id", "sale_date"
        )
        web_lines = lookup(web_lines, orders, "order_id", spread_by="sale_id")
        pos_lines = lines.where(col("channel") == STORE_CHANNEL).drop("customer_id")
        pos_lines = lookup(pos_lines, cards, "loyalty_number", spread_by="sale_id")
        enriched = union_all([web_lines.withColumn("status", status), pos_lines])
        enriched = enriched.withColumn("date_key", date_key("sale_date"))
        is_waiting = has_unknown_member() | expr(
            f"status = '{HELD}' OR (loyalty_number IS NOT NULL AND customer_id IS NULL)"
        )
        with_keys = self._keys.attach(
            enriched.fillna({"status": LOADED, "date_key": UNKNOWN_KEY})
        )
        return with_keys.withColumn("is_waiting", is_waiting)


def sales_fact_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all pending batches into the sales fact and return it.

    Surrogate keys come from the warehouse's dimensions. For a missing dimension, only its key
    mapping is stored.
    """
    fact = SalesFact(Warehouse(spark, warehouse_dir))
    fact.load(ParquetSource(spark, data_dir))
    return fact.read()
