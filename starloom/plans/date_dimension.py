"""Conformed date dimension for web order timestamps and store transaction dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    extract,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from starloom.functions.dates import date_key, day_of, week_start
from starloom.model.operational import ORDER, POS_LINE
from starloom.model.star import DATE_DIM
from starloom.operators.frames import union_all
from starloom.plans.loading import IncrementalLoad
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse


class DateDimension(IncrementalLoad):
    """A gap-free date dimension that is extended at either end to cover every source date."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, DATE_DIM, [ORDER, POS_LINE])

    def _apply(self, source: Source, batch_ids: list[int]) -> None:
        existing = self.read()
        dates = [
            existing.select("calendar_date"),
            source.read(ORDER, batch_ids).select(day_of("order_execution_time")),
            source.read(POS_LINE, batch_ids).select("store_sales_transaction_date"),
        ]
        calendar = build_calendar(union_all(df.toDF("day") for df in dates), "day")
        self.table.upsert(
            calendar.join(existing, "date_key", "left_anti"),
            batch_ids,
            is_new=lit(True),
        )


def build_calendar(df: DataFrame, date_column: str) -> DataFrame:
    """Build one dimension row per day from the earliest to the latest date in ``date_column``."""
    date_range = df.agg(sequence(F.min(date_column), F.max(date_column)).alias("days"))
    day = col("calendar_date")
    return date_range.select(explode("days").alias("calendar_date")).select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        dayofmonth(day).alias("day_of_month"),
        (weekday(day) + 1).alias("day_of_week"),
        (weekday(day) >= 5).alias("is_weekend"),
        week_start(day).alias("week_start"),
        extract(lit("YEAROFWEEK"), day).alias("iso_year"),
        weekofyear(day).alias("iso_week"),
    )


def date_dim_build(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Extend the date dimension to cover all order and point-of-sale dates and return it."""
    dimension = DateDimension(Warehouse(spark, warehouse_dir))
    dimension.load(ParquetSource(spark, data_dir))
    return dimension.read()
