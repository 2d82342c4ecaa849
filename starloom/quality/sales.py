"""Data quality checks for sales: rule violations, late-arriving dimensions and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starloom.functions.numbers import total, widen_integer
from starloom.model.operational import (
    CUSTOMER,
    ORDER,
    ORDER_LINE,
    PRODUCT,
    STORE,
    POS_LINE,
)
from starloom.model.tables import LONG, TEXT, StoredTable, columns
from starloom.operators.changelog import get_first_batch_per_key
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.plans.product_dimension import get_product_attributes
from starloom.plans.restatements import restatements
from starloom.plans.sale_lines import (
    sale_lines_without_customer,
    standard_order_lines,
    standard_orders,
    standard_till_lines,
)
from starloom.plans.store_dimension import get_store_attributes
from starloom.quality.rules import find_violations
from starloom.sources.base import Source
from starloom.storage.warehouse import Warehouse, open_source

FLAGGED_SALES = StoredTable(
    "quarantined_sales",
    columns(channel=TEXT, sale_id=LONG, rule_name=TEXT),
    key=("channel", "sale_id", "rule_name"),
)

# Maps each dimension to its source table and the foreign keys that reference it in sales tables.
MEMBER_REFERENCES = {
    "customer": (CUSTOMER, {ORDER: "customer_id"}),
    "product": (
        PRODUCT,
        {ORDER_LINE: "order_line_item_product_id", POS_LINE: "store_sales_product_id"},
    ),
    "store": (STORE, {POS_LINE: "store_sales_store_id"}),
}


def find_sales_violations(
    sales_df: DataFrame, products_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Return one row per sale line and violated rule. A rule that evaluates to null passes."""
    source_sign = when(col("is_return"), -1).otherwise(1)
    quantity = source_sign * col("quantity")
    paid_cents = source_sign * col("amount_cents")
    required_columns = (
        "sale_date",
        "product_id",
        "quantity",
        "list_cents",
        "amount_cents",
    )
    rules = {
        "missing_value": expr(
            " OR ".join(f"{name} IS NULL" for name in required_columns)
        ),
        "bad_quantity": quantity <= 0,
        "overcharged": (quantity > 0)
        & (paid_cents > widen_integer(quantity) * col("list_cents")),
        "store_not_open": expr("sale_date < opened_date OR sale_date > closed_date"),
        "before_introduction": expr("sale_date < introduced_date"),
    }
    store_dates_df = stores_df.select("store_id", "opened_date", "closed_date")
    with_store_df = lookup(sales_df, store_dates_df, "store_id", spread_by="sale_id")
    enriched_df = lookup(
        with_store_df, products_df.select("product_id", "introduced_date"), "product_id"
    )
    return find_violations(enriched_df, ["channel", "sale_id"], rules)


def find_late_arriving_members(source: Source) -> DataFrame:
    """Return dimension members that arrive after sales rows reference them, or never arrive."""
    early_reference_dfs = []
    for dimension, (member_table, foreign_keys) in MEMBER_REFERENCES.items():
        first_batch_df = get_first_batch_per_key(
            source.read(member_table), member_table.key, "member_batch_id"
        )
        references_df = union_all(
            source.read(table).selectExpr(
                f"'{dimension}' AS dimension",
                f"{column} AS member_id",
                f"'{table.name}' AS source_table",
                f"{table.key} AS row_id",
                "batch_id",
            )
            for table, column in foreign_keys.items()
        ).where("member_id IS NOT NULL")
        joined_df = lookup(
            references_df,
            first_batch_df.withColumnRenamed(member_table.key, "member_id"),
            "member_id",
        )
        early_reference_dfs.append(
            joined_df.where("member_batch_id IS NULL OR batch_id < member_batch_id")
        )
    return (
        union_all(early_reference_dfs)
        .groupBy("dimension", "member_id")
        .agg(
            F.min("batch_id").alias("first_reference_batch_id"),
            F.min("member_batch_id").alias("member_batch_id"),
            count_distinct("source_table", "row_id").alias("early_records"),
        )
    )


def reconcile_sales(source: Source) -> DataFrame:
    """Sum the rows and cents of both sales changelogs by outcome: loaded or an exclusion reason."""
    orders_df = standard_orders(source.current(ORDER)).select(
        "order_id", "is_cancelled"
    )
    web_df = lookup(
        _compute_line_totals(standard_order_lines(source.read(ORDER_LINE))),
        orders_df,
        "order_id",
    )
    pos_changelog_df = standard_till_lines(source.read(POS_LINE)).withColumn(
        "order_id", lit(None)
    )
    pos_df = _compute_line_totals(pos_changelog_df).withColumn(
        "is_cancelled", lit(False)
    )
    current_outcome = (
        when(isnull("is_cancelled"), "no_order")
        .when(col("is_cancelled"), "cancelled")
        .otherwise("loaded")
    )
    unpivot_expr = """
        stack(3,
            'copy', all_rows - versions, all_cents - version_cents,
            'superseded', versions - 1, version_cents - current_cents,
            current_outcome, 1L, current_cents
        ) AS (outcome, row_count, amount_cents)
    """
    return (
        web_df.unionByName(pos_df)
        .withColumn("current_outcome", current_outcome)
        .selectExpr("channel", unpivot_expr)
        .where("row_count > 0")
        .groupBy("channel", "outcome")
        .agg(
            total("row_count").alias("row_count"),
            total("amount_cents").alias("amount_cents"),
        )
    )


def dq_sales_rules(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine sale lines with missing or invalid values and return one row per violation."""
    source = open_source(spark, data_dir)
    sales_df = sale_lines_without_customer(source)
    quarantine = Warehouse(spark, warehouse_dir).table(FLAGGED_SALES)
    quarantine.replace(
        find_sales_violations(
            sales_df, get_product_attributes(source), get_store_attributes(source)
        )
    )
    return quarantine.read()


def late_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving customers, products and stores referenced by sales."""
    return find_late_arriving_members(open_source(spark, data_dir))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source sales row counts and amounts as loaded or excluded, with the reason."""
    return reconcile_sales(open_source(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's delta to daily sales totals, for updating aggregates incrementally."""
    return restatements(open_source(spark, data_dir))


def _compute_line_totals(changelog_df: DataFrame) -> DataFrame:
    """Compute per-line counts and cents for all rows, distinct versions and the current version."""
    grouped_by_version = changelog_df.fillna(0, ["amount_cents"]).groupBy(
        "channel", "sale_id", "batch_id", "updated_at", "order_id", "amount_cents"
    )
    version_order = struct("batch_id", "updated_at")
    return (
        grouped_by_version.count()
        .groupBy("channel", "sale_id")
        .agg(
            F.sum("count").alias("all_rows"),
            F.sum(expr("count * amount_cents")).alias("all_cents"),
            count("*").alias("versions"),
            F.sum("amount_cents").alias("version_cents"),
            max_by("amount_cents", version_order).alias("current_cents"),
            max_by("order_id", version_order).alias("order_id"),
        )
    )
