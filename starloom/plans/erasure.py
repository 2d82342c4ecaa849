"""Erase customers' personal data (PII) on request while retaining their rows and sales."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, lit, sort_array

from starloom.functions.numbers import total
from starloom.ingest.extract import extract_changed
from starloom.ingest.inventory import REJECTED_RECORDS
from starloom.model.operational import CUSTOMER, SYSTEMS, POS_LINE
from starloom.model.personal import ERASURE_REQUESTS, OWNER_COLUMNS, get_pii_columns
from starloom.model.star import CUSTOMER_DIM, CUSTOMER_HISTORY, UNKNOWN_KEY
from starloom.model.tables import (
    LONG,
    TIMESTAMP,
    SourceTable,
    StoredTable,
    Table,
    columns,
)
from starloom.operators.frames import conform_to_schema, union_all
from starloom.operators.joins import lookup, semi_join, anti_join
from starloom.plans.customer_dimension import REJECTED_ADDRESSES, CustomerDimension
from starloom.plans.customer_history import CustomerHistory
from starloom.plans.replica import Replica
from starloom.plans.sale_lines import get_card_holders
from starloom.plans.sales_fact import LOADED, SalesFact
from starloom.plans.star_schema import StarSchema
from starloom.quality.customers import MALFORMED_ADDRESSES, find_malformed_addresses
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize, scratch_scope
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.batch_store import BatchStore
from starloom.storage.erasures import ERASED_IDS, LOYALTY_CARD
from starloom.storage.warehouse import Warehouse
from starloom.streaming.topic import REJECTED_MESSAGES

logger = logging.getLogger(__name__)

ERASURE_LOG = StoredTable(
    "erasure_log",
    columns(request_id=LONG, customer_id=LONG, requested_at=TIMESTAMP),
    key=("request_id",),
)


class Erasure:
    """Processes erasure requests for one warehouse. No other job may write to it concurrently.

    The customers, their loyalty cards and their records are first added to the erasure registry,
    which is applied to every later write. Then all data containing their PII is rewritten: staging,
    quarantines, replicas, dimension and history, including versions from earlier batches. Requests
    are logged last, so the next run completes an interrupted erasure.

    The library does not delete files from a persistent warehouse. An erasure is complete once a
    retention job has deleted the directories returned by :meth:`leftovers`.
    """

    def __init__(self, warehouse: Warehouse):
        self.log = warehouse.table(ERASURE_LOG)
        self._warehouse = warehouse
        self._register = warehouse.erasures
        self._replicas = {
            table: Replica(warehouse, table).table for table in OWNER_COLUMNS
        }
        derived_tables = map(
            warehouse.table, (CUSTOMER_DIM, CUSTOMER_HISTORY, MALFORMED_ADDRESSES)
        )
        self._tables = [*derived_tables, *self._replicas.values()]
        quarantines = (REJECTED_ADDRESSES, REJECTED_MESSAGES, REJECTED_RECORDS)
        self._stores = {warehouse.quarantine(table): [table] for table in quarantines}
        for system, tables in SYSTEMS.items():
            for store in (
                warehouse.stage.of_system(system),
                warehouse.stage.late_rows(system),
            ):
                self._stores[store] = [
                    table for table in tables if table in OWNER_COLUMNS
                ]

    def run(self, requests: DataFrame) -> None:
        """Erase the requested customers' PII, plus any new PII of previously erased customers."""
        spark = self._warehouse.spark
        registry = self._register.table
        with scratch_scope(spark):
            valid_requests = requests.where("customer_id IS NOT NULL").dropDuplicates(
                ["request_id"]
            )
            pending = materialize(
                anti_join(valid_requests, self.log.read(), "request_id")
            )
            customers = union_all([pending, self._erased_customers()]).select(
                "customer_id"
            )
            new_entries = self._entries(materialize(customers.distinct())).subtract(
                registry.read()
            )
            if not (new_entries := materialize(new_entries)).isEmpty():
                registry.upsert(new_entries)
            registry_version = registry.head().number
            if needs_rewrite := registry_version > max(self.log.head().progress, 0):
                self._rewrite()
            if needs_rewrite or not pending.isEmpty():
                self.log.upsert(pending, progress=registry_version, is_new=lit(True))

    def leftovers(self) -> list[str]:
        """List superseded and orphaned directories, the only ones that may still hold erased PII."""
        datasets = (*self._tables, *self._stores)
        return [folder for dataset in datasets for folder in dataset.unused_folders()]

    def holdings(self) -> DataFrame:
        """Count the rows and remaining PII values per stored table and customer."""
        warehouse, counts = self._warehouse, []
        for table, owner_column in OWNER_COLUMNS.items():
            df = self._owned(
                table, warehouse.stage.of_system(table.system).read(table), owner_column
            )
            dedup_columns = [table.key, "batch_id", table.updated_at]
            counts.append(
                _count_pii_by_owner(table.name, table, df, "owner", dedup_columns)
            )
        for name, table, owner_column in (
            (CUSTOMER_DIM.name, CUSTOMER_DIM, "customer_key"),
            (CUSTOMER_HISTORY.name, CUSTOMER_HISTORY, "customer_key"),
            ("quarantine", MALFORMED_ADDRESSES, "customer_id"),
        ):
            counts.append(
                _count_pii_by_owner(
                    name, table, warehouse.table(table).read(), owner_column
                )
            )
        sales = (
            SalesFact(warehouse).lines(LOADED).where(col("customer_sk") != UNKNOWN_KEY)
        )
        counts.append(
            sales.groupBy(lit("sales_fact").alias("stored_table"), "customer_id").agg(
                count("*").alias("row_count"),
                lit(0).cast("long").alias("personal_values"),
                total("amount_cents").alias("amount_cents"),
            )
        )
        erased = self._erased_customers().withColumn("requested", lit(True))
        return (
            union_all(counts)
            .join(erased, "customer_id", "left")
            .selectExpr(
                *("stored_table", "customer_id", "requested IS NOT NULL AS is_erased"),
                *("row_count", "personal_values", "amount_cents"),
            )
        )

    def _erased_customers(self) -> DataFrame:
        entries = self._register.table.read().where(col("subject") == CUSTOMER.name)
        return entries.selectExpr("erased_id AS customer_id")

    def _entries(self, customers: DataFrame) -> DataFrame:
        """Build registry entries for the customers, their cards and the records referencing them."""

        def to_entries(subject: str, ids: DataFrame) -> DataFrame:
            return ids.toDF("erased_id", *ids.columns[1:]).withColumn(
                "subject", lit(subject)
            )

        cards = semi_join(
            get_card_holders(self._held(CUSTOMER)), customers, "customer_id"
        )
        cards = cards.select("loyalty_number")
        entries = [
            to_entries(CUSTOMER.name, customers),
            to_entries(LOYALTY_CARD, cards),
        ]
        for table, owner_column in OWNER_COLUMNS.items():
            if table is CUSTOMER:
                continue
            df = self._owned(table, self._held(table), owner_column)
            ids = (
                semi_join(df, customers.toDF("owner"), "owner")
                .select(table.key)
                .distinct()
            )
            if table is POS_LINE:
                unmatched = df.where(
                    f"owner IS NULL AND {owner_column} IS NOT NULL"
                ).groupBy(table.key)
                cards = unmatched.agg(
                    sort_array(collect_set(owner_column)).alias("unheld_cards")
                )
                ids = ids.join(cards, table.key, "left")
            entries.append(to_entries(table.name, ids))
        return conform_to_schema(union_all(entries), ERASED_IDS.schema)

    def _held(self, table: SourceTable) -> DataFrame:
        """Return all rows of a source table that are stored in the warehouse."""
        stores = [store for store, tables in self._stores.items() if table in tables]
        return union_all(
            [self._replicas[table].read(), *(store.read(table) for store in stores)]
        )

    def _owned(self, table: SourceTable, df: DataFrame, owner_column: str) -> DataFrame:
        """Add an ``owner`` column with the id of each row's customer."""
        if table is not POS_LINE:
            return df.withColumn("owner", col(owner_column))
        card_holders = get_card_holders(self._held(CUSTOMER)).toDF(
            owner_column, "owner"
        )
        return lookup(df, card_holders, owner_column, spread_by=table.key)

    def _rewrite(self) -> None:
        """Rewrite all data that still contains PII covered by the erasure registry."""
        rewrite_tasks = [
            partial(self._rewrite_store, *item) for item in self._stores.items()
        ]
        for table in self._tables:
            find_exposed = partial(self._register.exposed, table.declaration)
            rewrite_tasks.append(partial(table.rewrite, find_exposed))
        run_in_parallel(self._warehouse.spark, *rewrite_tasks)
        # Distinguishing rewritten rows from late-arriving ones requires the superseded files.
        if (star := StarSchema(self._warehouse)).sales.table.exists():
            star.review_feeds()

    def _rewrite_store(self, store: BatchStore, tables: list[Table]) -> None:
        for table in tables:
            if parts := store.parts([table]):
                df = store.read_parts(table, parts, origins=True)
                exposed = self._register.exposed(table, df)
                affected_parts = set(
                    exposed.select("batch_id", "origin").distinct().collect()
                )
                store.rewrite(
                    table,
                    [p for p in parts if (p.batch_id, p.origin) in affected_parts],
                )


def customer_erasure(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the erasure requests in ``data_dir`` and report remaining data by table and customer.

    A new warehouse is first populated from the tables in ``data_dir``. In a temporary warehouse
    created by this run, superseded files are deleted. In a persistent warehouse they are logged
    and must be deleted by a retention job.
    """
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists():
        _populate_warehouse(source, warehouse)
    erasure = Erasure(warehouse)
    erasure.run(source.read(ERASURE_REQUESTS))
    for folder in erasure.leftovers():
        if warehouse.trial_folder:
            warehouse.trial_folder.discard_inner(folder)
        else:
            logger.warning("to complete the erasure, delete %s", folder)
    return erasure.holdings()


def _populate_warehouse(source: Source, warehouse: Warehouse) -> None:
    stage = warehouse.stage
    extract_changed(source, stage, list(OWNER_COLUMNS))

    def load_dimension_and_fact() -> None:
        CustomerDimension(warehouse).load(stage)
        SalesFact(warehouse).load(source)

    run_in_parallel(
        warehouse.spark,
        load_dimension_and_fact,
        lambda: CustomerHistory(warehouse).load(stage),
        lambda: warehouse.table(MALFORMED_ADDRESSES).replace(
            find_malformed_addresses(source)
        ),
    )


def _count_pii_by_owner(
    name: str,
    table: Table,
    df: DataFrame,
    owner_column: str,
    dedup_columns: list[str] | None = None,
) -> DataFrame:
    """Count rows and non-null PII values by owner, deduplicating on ``dedup_columns`` if given."""
    pii_count = sum(isnotnull(column).cast("long") for column in get_pii_columns(table))
    projected = df.where(isnotnull(owner_column)).select(
        owner_column, pii_count.alias("values"), *dedup_columns or []
    )
    return (
        (projected.distinct() if dedup_columns else projected)
        .groupBy(
            lit(name).alias("stored_table"), col(owner_column).alias("customer_id")
        )
        .agg(count("*").alias("row_count"), F.sum("values").alias("personal_values"))
    )
