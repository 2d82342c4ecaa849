"""Sessionize events by key without shuffling all of a key's events into a single task."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when, window

from starloom.operators.joins import lookup


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start``, the session's first event time. Inactivity over ``gap`` ends a session.

    Events are bucketed into tumbling windows of length ``gap``, so events in a slot share a session.
    The window that links slots sees one row per slot, so its size is bounded by the time range.
    """
    slot_start = window(
        time_col, f"{max(gap // timedelta(microseconds=1), 1)} microseconds"
    )["start"]
    bucketed_events = events.withColumn("slot", slot_start)
    key_window = Window.partitionBy(key).orderBy("slot")
    is_same_session = col("first_time") <= lag("last_time").over(key_window) + lit(gap)
    session_starts = (
        bucketed_events.groupBy(key, "slot")
        .agg(F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"))
        .withColumn(
            "own_start", when(is_same_session, None).otherwise(col("first_time"))
        )
        .select(key, "slot", F.max("own_start").over(key_window).alias("session_start"))
    )
    return lookup(bucketed_events, session_starts, [key, "slot"], "inner").drop("slot")
