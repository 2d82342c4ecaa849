"""Top-N product recommendations for each buyer.

The model assumes a buyer picks a category by their own affinity, smoothed towards a global prior,
and then a product in that category by popularity. All buyers therefore share the same ranking
within a category, and follow the global ranking across categories they have never bought from. A
buyer's best candidates are thus at the top of a few shared popularity lists, and only those are
scored. The result is exact without a cross join of buyers and products.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    size,
    when,
)

from starloom.analytics.inputs import load_report_inputs
from starloom.learning import CUTOFF_DATE
from starloom.operators.changelog import top_n_per_group
from starloom.operators.joins import lookup
from starloom.operators.ordered import count_before, with_running
from starloom.plans.sale_lines import filter_purchases
from starloom.runtime.scratch import materialize

# Weight of the global prior, as a pseudo-count of products purchased by the buyer.
PRIOR_WEIGHT = 5.0

# Number of list positions per page when collecting a buyer's purchased positions.
PAGE_SIZE = 65_536

# Key of the global popularity list. Safe because a category is never the empty string.
_OVERALL = ""


def generate_recommendations(
    sales: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_n: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top unpurchased products for each buyer with purchases before the cutoff."""
    history = filter_purchases(sales).where(col("sale_date") < cutoff)
    interactions = history.select("customer_id", "product_id").distinct()
    purchases = materialize(
        lookup(
            interactions,
            products.select("product_id", "category"),
            "product_id",
            "inner",
        )
    )
    rankings = materialize(_build_popularity_lists(purchases))
    purchased = lookup(
        purchases,
        rankings.select("product_id", "list", "position"),
        "product_id",
        "inner",
    )

    affinity = when(col("list") == _OVERALL, 0).otherwise(col("owned"))
    score = (
        affinity * col("share_of_list")
        + PRIOR_WEIGHT * col("buyers") / purchases.count()
    )
    candidates = lookup(
        _get_top_unpurchased_positions(purchased, top_n, page_size),
        rankings,
        ["list", "position"],
        "inner",
    )
    rank_order = [desc("score"), "product_id"]
    # A product appears in at most two lists, so 2 * top_n candidates suffice before deduplication.
    shortlist = top_n_per_group(
        candidates.withColumn("score", score),
        ["customer_id"],
        rank_order,
        2 * top_n,
        "place",
    )
    scored = shortlist.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    return top_n_per_group(
        scored, ["customer_id"], rank_order, top_n, "list_position"
    ).select("customer_id", "list_position", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF_DATE,
    list_length: int = 10,
) -> DataFrame:
    """Recommend unpurchased products to each buyer, based on purchases in both channels."""
    inputs = load_report_inputs(spark, data_dir)
    return generate_recommendations(
        inputs.sales(), inputs.products(), cutoff, list_length
    )


def _build_popularity_lists(purchases: DataFrame) -> DataFrame:
    """Rank each list's products by descending buyer count, adding a 0-based position and share."""
    popularity = purchases.groupBy("product_id", "category").agg(
        count("*").alias("buyers")
    )
    entries = popularity.withColumn("list", explode(array("category", lit(_OVERALL))))
    ranked = with_running(
        entries, ["list"], [desc("buyers"), "product_id"], position=count_before()
    )
    list_totals = entries.groupBy("list").agg(F.sum("buyers").alias("list_buyers"))
    with_totals = lookup(ranked, list_totals, "list", "inner")
    return with_totals.withColumn("share_of_list", expr("buyers / list_buyers"))


def _get_top_unpurchased_positions(
    purchased: DataFrame, top_n: int, page_size: int
) -> DataFrame:
    """Return the top unpurchased positions and purchased count (``owned``) per buyer and list.

    Positions are collected by page to avoid task skew from buyers who purchased most of the
    catalogue. The first page is always included, as is any page following one with a purchase in
    its last ``top_n`` positions.
    """
    page = f"position div {page_size}"
    next_page = f"(position + {top_n}) div {page_size}"
    candidate_pages = f"explode(array_distinct(array(0L, {page}, {next_page}))) AS page"
    start = f"page * {page_size}"
    end = f"{start} + least(size(taken) + {top_n}, {page_size}) - 1"
    unpurchased = expr(
        f"slice(array_except(sequence({start}, {end}), taken), 1, {top_n})"
    )
    return (
        purchased.selectExpr("customer_id", "list", "position", candidate_pages)
        .groupBy("customer_id", "list", "page")
        .agg(expr(f"collect_list(if({page} = page, position, NULL)) AS taken"))
        .withColumn(
            "owned",
            F.sum(size("taken")).over(Window.partitionBy("customer_id", "list")),
        )
        .withColumn("position", explode(unpurchased))
    )
