"""Store receipts rebuilt from POS lines, so that store baskets can be analysed like web orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from starloom.functions.numbers import total
from starloom.model.operational import CUSTOMER, POS_LINE
from starloom.model.tables import LONG, TEXT, TIMESTAMP, StoredTable, columns
from starloom.operators.joins import lookup
from starloom.plans.loading import IncrementalLoad
from starloom.plans.replica import Replica
from starloom.plans.sale_lines import get_card_holders, standard_till_lines
from starloom.runtime.scratch import materialize
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse

RECEIPTS = StoredTable(
    "store_receipts",
    columns(
        receipt_id=LONG,
        store_id=LONG,
        loyalty_number=LONG,
        entered_at=TIMESTAMP,
        line_count=LONG,
        return_count=LONG,
        product_ids=TEXT,
        units=LONG,
        net_cents=LONG,
    ),
    key=("entered_at", "receipt_id"),
    rising=("entered_at",),
)
RECEIPT_LINES = StoredTable(
    "receipt_lines",
    columns(sale_id=LONG, receipt_id=LONG, entered_at=TIMESTAMP),
    key=("sale_id",),
    rising=("sale_id",),
)


class StoreReceipts(IncrementalLoad):
    """Incremental load of receipts and the mapping from POS line to ``receipt_id``.

    POS lines have no receipt number, so they are grouped by store, entry timestamp, loyalty card
    and payment card. The lowest sale id in a group is the receipt id. Each load rebuilds the
    receipts for both the new and the previous timestamps of the incoming lines.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, RECEIPT_LINES, [POS_LINE])
        self._receipts = warehouse.table(RECEIPTS)
        self._till_lines = Replica(warehouse, POS_LINE)

    def receipts(self, card_holders: DataFrame) -> DataFrame:
        """Return the stored receipts with each loyalty number resolved to its current holder."""
        receipts = lookup(
            self._receipts.read(),
            card_holders,
            "loyalty_number",
            spread_by="receipt_id",
        )
        return receipts.select(
            "receipt_id", "store_id", "customer_id", *RECEIPTS.schema.names[3:]
        )

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        self._till_lines.load(source, batch_ids)
        entered_at = col(POS_LINE.inserted_at).alias("entered_at")
        incoming = standard_till_lines(source.read(POS_LINE, batch_ids), entered_at)
        existing = materialize(self.table.read_matching(incoming))
        timestamps = incoming.select("entered_at").union(existing.select("entered_at"))
        timestamps = materialize(timestamps.distinct())

        current_lines = self._till_lines.table.read_matching(
            timestamps.toDF(POS_LINE.inserted_at), on=[POS_LINE.inserted_at]
        )
        grouping_key = struct(
            "store_id", "entered_at", "loyalty_number", "store_sales_cc_number"
        )
        lines = standard_till_lines(current_lines, entered_at, "store_sales_cc_number")
        lines = lines.withColumn("receipt", grouping_key)
        receipts = materialize(_receipts(lines))

        # Commit the lines last so that an interrupted load is retried in full.
        key = self._receipts.key
        existing_receipts = self._receipts.read_matching(timestamps, on=["entered_at"])
        self._receipts.upsert(
            receipts.join(
                existing_receipts.select(*key, lit(True).alias("is_stored")),
                key,
                "full",
            ),
            remove=isnull("line_count"),
            is_new=isnull("is_stored"),
        )
        updates = lookup(
            lines, receipts.select("receipt", "receipt_id"), "receipt", "inner"
        )
        updates = updates.join(
            existing.selectExpr("sale_id", "true AS is_stored"), "sale_id", "left"
        )
        is_new = col("batch_id").isin(batch_ids) & isnull("is_stored")
        self.table.upsert(updates, batch_ids, is_new=is_new)


def store_receipts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Group the pending POS lines into receipts, store them and return all receipts."""
    source = ParquetSource(spark, data_dir)
    job = StoreReceipts(Warehouse(spark, warehouse_dir))
    job.load(source)
    return job.receipts(get_card_holders(source.read(CUSTOMER)))


def _receipts(lines: DataFrame) -> DataFrame:
    purchased_product_ids = sort_array(
        collect_set(when(~col("is_return"), col("product_id")))
    )
    return (
        lines.groupBy("receipt")
        .agg(
            F.min("sale_id").alias("receipt_id"),
            count("*").alias("line_count"),
            count_if("is_return").alias("return_count"),
            array_join(purchased_product_ids.cast("array<string>"), ",").alias(
                "product_ids"
            ),
            total("quantity").alias("units"),
            total("amount_cents").alias("net_cents"),
        )
        .select("*", "receipt.*")
    )
