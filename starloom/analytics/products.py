"""Product analytics: revenue rankings and ABC classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from starloom.analytics.inputs import load_report_inputs
from starloom.functions.dates import month_start
from starloom.functions.numbers import total, widen_integer
from starloom.model.operational import PRODUCT
from starloom.operators.changelog import top_n_per_group
from starloom.operators.ordered import count_before, sum_before, with_running
from starloom.plans.sale_lines import WEB_CHANNEL
from starloom.runtime.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of the
# products ranked above it.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def get_top_products_by_category(
    sales: DataFrame, products: DataFrame, places: int
) -> DataFrame:
    """Return the top products by net revenue per category and month, excluding unknown products."""
    monthly_sales = (
        sales.where("sale_date IS NOT NULL")
        .groupBy(month_start("sale_date").alias("sale_month"), "product_id")
        .agg(
            total("amount_cents").alias("net_cents"),
            total("amount_cents", col("channel") == WEB_CHANNEL).alias("web_cents"),
            total("quantity").alias("units"),
        )
        .join(products.select("product_id", "category", "name"), "product_id")
    )
    group_keys = ["sale_month", "category"]
    order_by = [desc("net_cents"), "product_id"]
    return top_n_per_group(
        monthly_sales, group_keys, order_by, places, "sales_rank"
    ).select(
        *group_keys,
        "sales_rank",
        "product_id",
        "name",
        "net_cents",
        "web_cents",
        "units"
    )


def assign_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by net revenue, adding cumulative share and ABC class where it is positive."""
    revenue = sales.groupBy("product_id").agg(total("amount_cents").alias("net_cents"))
    catalogue = (
        products.select("product_id").distinct().join(revenue, "product_id", "left")
    )
    catalogue = materialize(catalogue.fillna(0, ["net_cents"]))

    net_cents = col("net_cents")
    cents_before = col("cents_before")
    (total_positive_cents,) = catalogue.agg(total(net_cents, net_cents > 0)).first()
    abc_class = when(net_cents <= 0, "none")
    for name, percent in ABC_CLASS_THRESHOLDS.items():
        abc_class = abc_class.when(
            widen_integer(cents_before) * 100
            < widen_integer(lit(total_positive_cents)) * percent,
            name,
        )
    ranked = with_running(
        catalogue,
        [],
        [net_cents.desc(), "product_id"],
        products_before=count_before(),
        cents_before=sum_before(net_cents),
    )
    return ranked.select(
        "product_id",
        "net_cents",
        (col("products_before") + 1).alias("revenue_rank"),
        when(net_cents > 0, (cents_before + net_cents) / total_positive_cents).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Report the best-selling products per category and month across both channels."""
    inputs = load_report_inputs(spark, data_dir)
    return get_top_products_by_category(
        inputs.anonymous_sales(), inputs.products(), places
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full catalogue by net revenue and split it into classes A, B and C."""
    inputs = load_report_inputs(spark, data_dir)
    return assign_abc_classes(inputs.anonymous_sales(), inputs.source.read(PRODUCT))
