"""Market basket analysis. A basket is the set of products in one web order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from starloom.analytics.inputs import load_report_inputs
from starloom.operators.frames import union_all
from starloom.operators.graphs import weighted_pagerank
from starloom.operators.itemsets import find_frequent_itemsets
from starloom.operators.joins import lookup
from starloom.plans.sale_lines import WEB_CHANNEL
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize

BUNDLE_SIZES = (3, 4)
DAMPING = 0.85


def compute_product_pairs(sales: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent product pairs with their lift and confidence in both directions."""
    itemsets, basket_count = _mine_frequent_itemsets(sales, min_baskets, max_size=2)
    pairs = itemsets[2].toDF("product_a", "product_b", "pair_baskets")
    for side in "ab":
        item_counts = itemsets[1].toDF(f"product_{side}", f"baskets_{side}")
        pairs = lookup(pairs, item_counts, f"product_{side}", "inner")
    return pairs.withColumns(
        {
            "confidence_a_to_b": expr("pair_baskets / baskets_a"),
            "confidence_b_to_a": expr("pair_baskets / baskets_b"),
            "lift": expr(
                f"pair_baskets * {basket_count}D / (double(baskets_a) * baskets_b)"
            ),
        }
    )


def find_bundle_candidates(sales: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent itemsets of three or four products with their support."""
    itemsets, basket_count = _mine_frequent_itemsets(
        sales, min_baskets, max(BUNDLE_SIZES)
    )
    return union_all(
        itemsets[size].select(
            concat_ws(",", *itemsets[size].columns[:size]).alias("product_ids"),
            lit(size).alias("set_size"),
            col("baskets").alias("basket_count"),
            (col("baskets") / basket_count).alias("support"),
        )
        for size in BUNDLE_SIZES
    )


def compute_product_pagerank(
    sales: DataFrame, min_baskets: int, iterations: int
) -> DataFrame:
    """Compute product PageRank on the graph of frequent pairs, weighted by co-purchase count."""
    pairs = find_frequent_itemsets(_get_basket_items(sales), min_baskets, max_size=2)[2]
    return weighted_pagerank(pairs, iterations, DAMPING).withColumnRenamed(
        "node", "product_id"
    )


def basket_pairs(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 3
) -> DataFrame:
    """Report products bought together in web orders, for cross-selling."""
    sales = load_report_inputs(spark, data_dir).channel_sales(WEB_CHANNEL)
    return compute_product_pairs(sales, min_baskets)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Report sets of three or four products frequently ordered together, for bundle pricing."""
    sales = load_report_inputs(spark, data_dir).channel_sales(WEB_CHANNEL)
    return find_bundle_candidates(sales, min_baskets)


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 3, iterations: int = 10
) -> DataFrame:
    """Score products by their centrality in the co-purchase graph of frequent pairs."""
    sales = load_report_inputs(spark, data_dir).channel_sales(WEB_CHANNEL)
    return compute_product_pagerank(sales, min_baskets, iterations)


def _get_basket_items(sales: DataFrame) -> DataFrame:
    return materialize(sales.select("order_id", "product_id").dropna().distinct())


def _mine_frequent_itemsets(
    sales: DataFrame, min_baskets: int, max_size: int
) -> tuple[dict[int, DataFrame], int]:
    """Return the frequent itemsets keyed by size, and the total basket count."""
    basket_items = _get_basket_items(sales)
    itemsets, basket_count = run_in_parallel(
        sales.sparkSession,
        lambda: find_frequent_itemsets(basket_items, min_baskets, max_size),
        basket_items.select("order_id").distinct().count,
    )
    return itemsets, basket_count
