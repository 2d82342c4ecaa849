"""Forecast daily demand per channel and category over a four-week horizon."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
)

from starloom.analytics.inputs import load_report_inputs
from starloom.functions.numbers import safe_divide, total
from starloom.learning import CUTOFF_DATE
from starloom.plans.product_dimension import with_category
from starloom.runtime.scratch import materialize

HORIZON_DAYS = 28
BASELINE_DAYS = 112

# Training uses the full history, with weekly weights that decay exponentially at this half-life.
HALF_LIFE_WEEKS = 8

# Growth rarely continues at the same rate, so only this fraction of the trend is extrapolated.
TREND_DAMPING = 0.8

_SERIES_KEYS = ["channel", "category"]
# Added to the variance of the day index. Halves the slope fitted to only two weeks of history.
_TREND_REGULARIZATION = 16


def forecast_demand(sales: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Return the forecast, a flat baseline and actual demand per series and day from the cutoff.

    The forecast is a recency-weighted linear trend fitted to the series' full history, multiplied
    by its channel's day-of-week seasonality. Days are indexed relative to the cutoff, and only
    negative indices are used for training.
    """
    demand = sales.where("NOT is_return AND sale_date IS NOT NULL AND quantity > 0")
    daily_demand = materialize(
        with_category(demand, products)
        .groupBy(*_SERIES_KEYS, datediff("sale_date", lit(cutoff)).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    history = daily_demand.where("day < 0")
    calendar = materialize(_build_trading_calendar(history))
    seasonality = calendar.groupBy("channel", "weekday").agg(
        F.max("factor").alias("weekday_factor")
    )
    level = col("level") + TREND_DAMPING * col("growth") * (col("day") - col("centre"))
    return (
        _fit_trends(history, calendar)
        .withColumn("day", explode(sequence(lit(0), lit(HORIZON_DAYS - 1))))
        .withColumn("weekday", pmod("day", 7))
        .join(seasonality, ["channel", "weekday"], "left")
        .join(daily_demand, [*_SERIES_KEYS, "day"], "left")
        .select(
            *_SERIES_KEYS,
            date_add(lit(cutoff), "day").alias("forecast_date"),
            coalesce("units", lit(0)).alias("actual_units"),
            "baseline_units",
            greatest(level * col("weekday_factor"), lit(0.0)).alias("forecast_units"),
        )
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Forecast four weeks of daily units per category and channel, alongside the actuals."""
    inputs = load_report_inputs(spark, data_dir)
    return forecast_demand(inputs.anonymous_sales(), inputs.products(), cutoff)


def _build_trading_calendar(history: DataFrame) -> DataFrame:
    """Return each day of a channel's active weeks with a recency ``weight`` and a ``factor``.

    The factor is the weekday's demand relative to an average day. Weeks with no sales in the entire
    channel, such as those after an outlier date, are treated as missing data, not zero demand.
    """
    by_channel = Window.partitionBy("channel")
    by_weekday = Window.partitionBy("channel", "weekday")
    daily_totals = history.groupBy("channel", "day").agg(F.sum("units").alias("units"))
    age_weeks = F.max("week").over(by_channel) - col("week")
    days = (
        daily_totals.groupBy("channel", floor(col("day") / 7).cast("int").alias("week"))
        .agg(F.min("day").alias("opening_day"))
        .withColumn("opening_day", F.min("opening_day").over(by_channel))
        .withColumn("weight", F.pow(0.5, age_weeks / HALF_LIFE_WEEKS))
        .select("*", explode(sequence(lit(0), lit(6))).alias("weekday"))
        .withColumn("day", 7 * col("week") + col("weekday"))
        .where("day >= opening_day")
        .join(daily_totals, ["channel", "day"], "left")
    )
    weighted_units = coalesce(col("weight") * col("units"), lit(0.0))
    share = safe_divide(weighted_units, F.sum("weight").over(by_weekday))
    factor = safe_divide(
        7 * F.sum("share").over(by_weekday), F.sum("share").over(by_channel)
    )
    return days.withColumn("share", share).select(
        "channel", "day", "weekday", "weight", factor.alias("factor")
    )


def _fit_trends(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fit a weighted least-squares line to each series' deseasonalized demand.

    The line passes through ``level`` on day ``centre``. Days before the start of a series are
    excluded, and regularization shrinks the slope for short histories.
    """
    series = history.groupBy(*_SERIES_KEYS).agg(
        F.min("day").alias("first_day"),
        (total("units", col("day") >= -BASELINE_DAYS) / BASELINE_DAYS).alias(
            "baseline_units"
        ),
    )
    days = series.join(calendar, "channel").where("day >= first_day")
    day = col("day").cast("double")
    factor = col("factor")
    units = col("units")

    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(col("weight") * value), F.sum(col("weight") * factor))

    mean_day = weighted_mean(factor * day)
    level = weighted_mean(units)
    day_variance = (
        weighted_mean(factor * day * day) - mean_day * mean_day + _TREND_REGULARIZATION
    )
    return (
        days.join(history, [*_SERIES_KEYS, "day"], "left")
        .groupBy(*_SERIES_KEYS, "baseline_units")
        .agg(
            mean_day.alias("centre"),
            level.alias("level"),
            ((weighted_mean(units * day) - mean_day * level) / day_variance).alias(
                "growth"
            ),
        )
    )
