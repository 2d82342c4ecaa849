"""Lookup tables for sale lines: order headers (date and customer) and loyalty card holders.

The sales fact persists both as narrow tables because a line can arrive any number of batches before
or after its lookup row. The ``is_revised`` column flags rows that replaced different stored values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from starloom.model.operational import CUSTOMER, ORDER
from starloom.model.tables import BOOLEAN, DATE, LONG, StoredTable, columns
from starloom.operators.joins import semi_join, shuffle_if_large_files
from starloom.plans.loading import IncrementalLoad
from starloom.plans.sale_lines import get_card_holders, standard_orders
from starloom.sources.base import Source
from starloom.storage.warehouse import Warehouse

ORDER_HEADERS = StoredTable(
    "order_headers",
    columns(
        order_id=LONG,
        customer_id=LONG,
        sale_date=DATE,
        is_cancelled=BOOLEAN,
        is_revised=BOOLEAN,
    ),
    key=("order_id",),
    rising=("order_id",),
)
CARD_HOLDERS = StoredTable(
    "card_holders",
    columns(loyalty_number=LONG, customer_id=LONG, is_revised=BOOLEAN),
    key=("loyalty_number",),
)


class OrderHeaders(IncrementalLoad):
    """Incremental load of each order's current customer, date and cancellation flag."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, ORDER_HEADERS, [ORDER])

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        header = struct("customer_id", "sale_date", "is_cancelled")
        existing = self.table.read_matching(source.read(ORDER, batch_ids))
        existing = shuffle_if_large_files(
            existing.select("order_id", header.alias("before"))
        )
        updates = (
            standard_orders(source.current(ORDER, batch_ids))
            .join(existing, "order_id", "left")
            .where(~header.eqNullSafe(col("before")))
            .withColumn("is_revised", isnotnull("before"))
        )
        self.table.upsert(updates, batch_ids, is_new=~col("is_revised"))


class CardHolders(IncrementalLoad):
    """Mapping from each loyalty number to the lowest customer id seen with it so far."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, CARD_HOLDERS, [CUSTOMER])

    def repair(self, customers: DataFrame, cards: DataFrame) -> None:
        """Recompute the holders of the given ``loyalty_number`` values from all customer rows."""
        loyalty_numbers = cards.selectExpr("loyalty_number AS customer_loyalty_number")
        holders = get_card_holders(
            semi_join(customers, loyalty_numbers, "customer_loyalty_number")
        )
        candidates = cards.dropna().distinct().join(holders, "loyalty_number", "left")
        self._store(candidates, "NOT customer_id <=> stored_id")

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        candidates = get_card_holders(source.read(CUSTOMER, batch_ids))
        self._store(
            candidates, "stored_id IS NULL OR customer_id < stored_id", batch_ids
        )

    def _store(
        self, candidates: DataFrame, condition: str, batch_ids: Sequence[int] = ()
    ) -> None:
        existing = self.table.read_matching(candidates).selectExpr(
            "loyalty_number", "customer_id AS stored_id", "true AS is_revised"
        )
        updates = candidates.join(
            shuffle_if_large_files(existing), "loyalty_number", "left"
        ).where(condition)
        self.table.upsert(updates, batch_ids, is_new=isnull("is_revised"))
