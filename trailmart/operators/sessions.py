"""Sessionization based on an inactivity gap.

Callers first aggregate events into spans, one per key and ``session_slot``. A slot is as long as the gap, so no
session can time out between its events. Each key then has at most 48 spans per day to sort, regardless of traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from trailmart.functions.times import floor_time

SESSION_GAP_MINUTES = 30


def session_slot(column: str = "event_time") -> Column:
    return floor_time(column, SESSION_GAP_MINUTES).alias("slot")


def merge_sessions(spans: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Merge each key's spans (``session_start``, ``session_end``) that overlap or are at most the gap apart."""
    window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(
        f"session_start - busy_until > interval {SESSION_GAP_MINUTES} minutes"
    )
    return (
        spans.withColumn("busy_until", max_previous_end)
        .withColumn("session", count_if(is_new_session).over(window))
        .groupBy(key, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *aggregates,
        )
        .drop("session")
    )
