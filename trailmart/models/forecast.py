"""Hourly event forecasts based on daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, median

from trailmart.clickstream import Clickstream
from trailmart.functions.times import utc_literal

TRAINING_WEEKS = 3
HOURS_PER_WEEK = 168


def forecast_week(
    raw: Clickstream, start: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Forecast each device type's events in the 168 hours from ``start``, alongside the actual counts.

    Daily volume is the median for the same weekday in the training weeks, which is robust to a single outage or
    spike. It is split across hours using that device type's hour-of-day distribution in the training data.
    """
    first_step = -training_weeks * HOURS_PER_WEEK
    hourly_counts = (
        raw.events.select(
            "click_id", (col("hour") - utc_literal(start)).alias("since_start")
        )
        .groupBy("click_id", expr("int(since_start div interval 1 hour) AS step"))
        .count()
        .filter(f"step BETWEEN {first_step} AND {HOURS_PER_WEEK - 1}")
        .join(raw.devices, "click_id", "left")
        .groupBy("device_type", "step")
        .agg(F.sum("count").alias("events"))
    )
    gap_filled_counts = (
        hourly_counts.groupBy("device_type")
        .agg(
            expr("map_from_entries(collect_list(struct(step, events))) AS events"),
            F.min("step").alias("earliest"),
        )
        .filter("earliest < 0")
        .withColumn(
            "step", expr(f"explode(sequence({first_step}, {HOURS_PER_WEEK - 1}))")
        )
        .selectExpr(
            "device_type",
            "step",
            "floor(step / 24) AS day",
            "coalesce(events[step], 0) AS actual",
            "if(step < 0, actual, NULL) AS known",
        )
    )

    def device_window(*partition_exprs: str) -> WindowSpec:
        return Window.partitionBy("device_type", *map(expr, partition_exprs))

    hour_share = F.sum("known").over(device_window("pmod(step, 24)")) / F.sum(
        "known"
    ).over(device_window())
    return (
        gap_filled_counts.withColumn(
            "day_volume", F.sum("known").over(device_window("day"))
        )
        .withColumn(
            "forecast",
            median("day_volume").over(device_window("pmod(day, 7)")) * hour_share,
        )
        .filter("step >= 0")
        .select(
            "device_type",
            (utc_literal(start) + expr("step * interval 1 hour")).alias("hour"),
            "actual",
            "forecast",
        )
    )
