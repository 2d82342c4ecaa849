"""Customer analytics: segmentation, retention, channel usage and campaign control groups."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    months_between,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from starloom.analytics import REPORT_DATE
from starloom.analytics.inputs import load_report_inputs
from starloom.functions.dates import completed_years, month_start
from starloom.functions.numbers import total
from starloom.model.operational import CUSTOMER
from starloom.model.star import NOT_AVAILABLE
from starloom.operators.joins import lookup
from starloom.operators.ordered import sum_before, with_running
from starloom.plans.sale_lines import WEB_CHANNEL, filter_purchases, till_sales
from starloom.runtime.scratch import materialize

# Inclusive age ranges, in completed years.
AGE_COHORTS = ((0, 24), (25, 44), (45, 64), (65, 110))

RFM_SCORE_LEVELS = 5

_BUCKET_BITS = 14


def compute_referral_metrics(
    sales: DataFrame, customers: DataFrame, report_date: date
) -> DataFrame:
    """Aggregate customer counts, buyer counts and net revenue by referral source and age cohort."""
    customer_spend = sales.groupBy(col("customer_id").alias("customer_key")).agg(
        F.sum("amount_cents").alias("cents"),
        bool_or(~col("is_return")).alias("has_bought"),
    )
    cohorts = [
        when(col("age").between(*ages), "{}-{}".format(*ages)) for ages in AGE_COHORTS
    ]
    return (
        customers.join(customer_spend, "customer_key", "left")
        .withColumn("age", completed_years("date_of_birth", lit(report_date)))
        .withColumn("age_cohort", coalesce(*cohorts))
        .fillna(NOT_AVAILABLE, ["referral_type", "age_cohort"])
        .groupBy("referral_type", "age_cohort")
        .agg(
            count("*").alias("customers"),
            count_if("is_active").alias("active_customers"),
            count_if("has_bought").alias("buyers"),
            total("cents").alias("net_cents"),
        )
        .withColumn("cents_per_customer", expr("net_cents / customers"))
    )


def compute_rfm_metrics(purchases: DataFrame, report_date: date) -> DataFrame:
    """Compute each buyer's recency, frequency and spend from purchases before ``report_date``."""
    return (
        purchases.where(col("sale_date") < report_date)
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_date), F.max("sale_date")).alias("recency_days"),
            count_distinct("sale_date").alias("purchase_days"),
            total("amount_cents").alias("spend_cents"),
        )
    )


def assign_rfm_scores(buyers: DataFrame) -> DataFrame:
    """Score :func:`compute_rfm_metrics` output 1 to 5 by the share of buyers ranked strictly lower.

    Scores are derived from a histogram of each metric. Only each score's lower bound is collected
    to the driver, so scoring the buyers themselves needs no sort or join.
    """
    buyers = materialize(buyers)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchase_days"),
        "monetary_score": col("spend_cents"),
    }
    values = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "value")
    histogram = with_running(
        values.groupBy("score", "value").count(),
        ["score"],
        ["value"],
        worse=sum_before(col("count")),
    )
    score_level = expr(f"int(1 + {RFM_SCORE_LEVELS} * worse div {buyers.count()})")
    thresholds = histogram.groupBy("score", score_level).agg(F.min("value")).collect()

    def build_score_column(name: str) -> Column:
        result = lit(1)
        for _, level, lower_bound in sorted(
            row for row in thresholds if row.score == name
        ):
            result = when(metrics[name] >= lower_bound, level).otherwise(result)
        return result

    return buyers.withColumns({name: build_score_column(name) for name in metrics})


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of buyers grouped by first purchase month."""
    months_later = months_between("month", "cohort_month").cast("int")
    return (
        filter_purchases(sales)
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(F.sum("amount_cents").alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("buyers"), total("cents").alias("spend_cents"))
        .withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", expr("buyers / cohort_size"))
        .select(
            "cohort_month",
            "months_later",
            "cohort_size",
            "buyers",
            "retention",
            "spend_cents",
        )
    )


def summarize_channel_journeys(sales: DataFrame) -> DataFrame:
    """Return each buyer's first purchase channel, spend per channel and most visited store."""
    is_web = col("channel") == WEB_CHANNEL
    most_visited = F.min(when(isnotnull("store_id"), struct(-col("days"), "store_id")))
    journey = (
        when(isnull("first_store_date"), "web_only")
        .when(isnull("first_web_date"), "store_only")
        .when(expr("first_web_date < first_store_date"), "web_first")
        .when(expr("first_web_date > first_store_date"), "store_first")
        .otherwise("same_day")
    )
    buyers = (
        filter_purchases(sales)
        .groupBy("customer_id", "channel", "store_id")
        .agg(
            F.min("sale_date").alias("first_date"),
            count_distinct("sale_date").alias("days"),
            F.sum("amount_cents").alias("cents"),
        )
        .groupBy("customer_id")
        .agg(
            F.min(when(is_web, col("first_date"))).alias("first_web_date"),
            F.min(when(~is_web, col("first_date"))).alias("first_store_date"),
            total("cents", is_web).alias("web_cents"),
            total("cents", ~is_web).alias("store_cents"),
            most_visited["store_id"].alias("usual_store_id"),
        )
    )
    return buyers.select(
        "customer_id",
        "first_web_date",
        "first_store_date",
        journey.alias("journey"),
        "web_cents",
        "store_cents",
        "usual_store_id",
    )


def compute_loyalty_card_metrics(
    accounts: DataFrame, pos_lines: DataFrame
) -> DataFrame:
    """Return the owner and usage metrics of each loyalty number in accounts or POS sales."""
    issued_cards = (
        accounts.where("customer_loyalty_number IS NOT NULL")
        .groupBy(col("customer_loyalty_number").alias("loyalty_number"))
        .agg(
            F.min("customer_id").alias("customer_id"),
            count_distinct("customer_id").alias("accounts"),
        )
    )
    card_usage = (
        pos_lines.where("loyalty_number IS NOT NULL")
        .groupBy("loyalty_number")
        .agg(
            count("*").alias("till_lines"),
            count_distinct("store_id").alias("stores"),
            F.sum("amount_cents").alias("net_cents"),
            F.max("sale_date").alias("last_used_date"),
        )
    )
    cards = issued_cards.join(card_usage, "loyalty_number", "full")
    return cards.fillna(0, ["accounts", "till_lines", "stores", "net_cents"])


def assign_control_group(customers: DataFrame, share: float, seed: int) -> DataFrame:
    """Flag an exact share (rounded up) of each stratum's active customers as the control group.

    Customers are stratified by referral source and preferred status. Those with the lowest seeded
    hashes in each stratum are selected, so the sample is deterministic and independent of row
    order. The hash's leading bits split each stratum into even buckets that are ranked in parallel.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    strata = ["referral_type", "is_preferred"]
    sample_hash = xxhash64(lit(seed), "customer_key")
    active = materialize(customers.where("is_active").select("customer_key", *strata))
    bucket = struct(*strata, shiftright(sample_hash, 64 - _BUCKET_BITS).alias("number"))
    candidates = active.withColumns({"ticket": sample_hash, "band": bucket})

    stratum_window = Window.partitionBy(*[f"band.{name}" for name in strata])
    bucket_stats = (
        candidates.groupBy("band")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("control_size", ceil(col("stratum_size") * Decimal(str(share))))
        .withColumn(
            "earlier",
            F.sum("count").over(stratum_window.orderBy("band")) - col("count"),
        )
    )
    row_num = row_number().over(
        Window.partitionBy("band").orderBy("ticket", "customer_key")
    )
    return lookup(
        candidates.withColumn("place", row_num), bucket_stats, "band"
    ).selectExpr(
        *active.columns,
        "stratum_size",
        "bigint(control_size) AS control_size",
        "earlier + place <= control_size AS in_control",
    )


def referral_age_sales(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report buyers and revenue by referral source and age cohort."""
    inputs = load_report_inputs(spark, data_dir)
    return compute_referral_metrics(inputs.sales(), inputs.customers(), report_date)


def customer_rfm(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, for campaign targeting."""
    purchases = filter_purchases(load_report_inputs(spark, data_dir).sales())
    return assign_rfm_scores(compute_rfm_metrics(purchases, report_date))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each cohort of first-time buyers."""
    return compute_cohort_retention(load_report_inputs(spark, data_dir).sales())


def cross_channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single view of each buyer across the web and store channels."""
    return summarize_channel_journeys(load_report_inputs(spark, data_dir).sales())


def loyalty_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loyalty numbers linking POS sales to web accounts, including unused and orphaned ones."""
    source = load_report_inputs(spark, data_dir).source
    return compute_loyalty_card_metrics(source.read(CUSTOMER), till_sales(source))


def campaign_control_sample(
    spark: SparkSession, data_dir: str, *, share: float = 0.1, seed: int = 1
) -> DataFrame:
    """Sample a deterministic, stratified control group from the active customers."""
    customers = load_report_inputs(spark, data_dir).customers()
    return assign_control_group(customers, share, seed)
