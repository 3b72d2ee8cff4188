"""Exact distinct counts of users and clicks, which are not additive across hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    to_date,
    try_divide,
)

from trailmart.clickstream import Clickstream
from trailmart.functions.pages import is_purchase
from trailmart.functions.times import zone_or_utc
from trailmart.operators.grouping import union_all
from trailmart.operators.joins import join_null_safe
from trailmart.operators.skew import lookup_join
from trailmart.storage.scratch import materialize

WEEK_DAYS = 7


def get_source_audiences(raw: Clickstream) -> DataFrame:
    """Return one row per click and source with the click's user ID, which may be null."""
    sources = raw.pairs("utm_source").select("click_id", "utm_source").distinct()
    return sources.join(raw.devices, "click_id").select("utm_source", "user_custom_id")


def compute_source_reach(raw: Clickstream) -> DataFrame:
    """Compute each source's distinct users, users exclusive to it, and reach (its share of all users)."""
    audiences = materialize(get_source_audiences(raw).distinct())
    users = (
        audiences.filter("user_custom_id IS NOT NULL")
        .groupBy("user_custom_id")
        .agg(count("*").alias("sources"), F.min("utm_source").alias("utm_source"))
    )
    exclusive_counts = (
        users.filter("sources = 1")
        .groupBy("utm_source")
        .agg(count("*").alias("exclusive_users"))
    )
    totals = audiences.groupBy("utm_source").agg(count("user_custom_id").alias("users"))
    return (
        join_null_safe(totals, exclusive_counts, ["utm_source"], "left")
        .fillna(0, "exclusive_users")
        .withColumn("reach", try_divide("users", users.agg(count("*")).scalar()))
    )


def rollup_buyers(raw: Clickstream) -> DataFrame:
    """Count purchases and distinct buyers per region, per country and in total."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'total' END AS level"
    )
    geo_rollup = (
        raw.pairs(where=is_purchase())
        .groupBy("click_id")
        .agg(F.sum("copies").alias("purchases"))
        .join(raw.devices, "click_id")
        .join(raw.places, "click_id")
        .rollup("geo_country", "geo_region_name")
        .agg(
            level,
            F.sum("purchases").alias("purchases"),
            count_distinct("user_custom_id").alias("buyers"),
        )
    )
    # A rollup of empty input has no grand total row, so add a zero row to guarantee one.
    zero_total = geo_rollup.sparkSession.sql(
        "SELECT 'total' AS level, 0L AS purchases, 0L AS buyers"
    )
    return (
        union_all([geo_rollup, zero_total])
        .groupBy("level", "geo_country", "geo_region_name")
        .agg(F.sum("purchases").alias("purchases"), F.sum("buyers").alias("buyers"))
    )


def local_activity(raw: Clickstream) -> DataFrame:
    """Count events and clicks per weekday (1 is Monday) and hour in each click's time zone, or UTC if unknown."""
    time_zones = (
        raw.geo.groupBy("click_id")
        .agg(F.min("geo_timezone").alias("zone"))
        .withColumn("zone", zone_or_utc(raw.geo.sparkSession, "zone"))
    )
    events = raw.events.select("click_id", "event_time").filter(
        "event_time IS NOT NULL"
    )
    return (
        lookup_join(events, time_zones, raw.hot_clicks, "left")
        .withColumn(
            "local_time",
            expr("convert_timezone('UTC', coalesce(zone, 'UTC'), event_time)"),
        )
        .groupBy(
            expr("weekday(local_time) + 1 AS weekday"),
            expr("hour(local_time) AS local_hour"),
        )
        .agg(
            count("*").alias("events"), count_distinct("click_id").alias("click_count")
        )
    )


def compute_campaign_conversion(raw: Clickstream) -> DataFrame:
    """Compute clicks, converting clicks, distinct purchases and conversion rate per source and campaign.

    A click converts only for the UTM tags on its purchase events.
    """
    utm_columns = ["utm_source", "utm_campaign"]
    # Deduplicate non-purchase events to one row per click and UTM tags to shrink the input to the distinct counts.
    touches = (
        raw.pairs(*utm_columns, is_purchase().alias("bought"))
        .filter("click_id IS NOT NULL")
        .selectExpr(*utm_columns, "click_id", "if(bought, event_id, NULL) AS purchase")
        .distinct()
    )
    return (
        touches.groupBy(*utm_columns)
        .agg(
            expr("count(DISTINCT click_id) AS click_count"),
            expr(
                "count(DISTINCT if(purchase IS NULL, NULL, click_id)) AS buying_clicks"
            ),
            expr("count(DISTINCT purchase) AS purchases"),
        )
        .withColumn("conversion_rate", expr("buying_clicks / click_count"))
    )


def count_active_users(raw: Clickstream) -> DataFrame:
    """Count daily active, rolling seven-day active and new users for each date with activity.

    Each active day is exploded into the dates up to the user's next active day, capped at a week. This counts
    each user once per rolling window without a second distinct count.
    """
    user_window = Window.partitionBy("user_custom_id").orderBy("day")
    return (
        _get_active_days(raw)
        .withColumns(
            {
                "next_day": lead("day").over(user_window),
                "is_first": lag("day").over(user_window).isNull(),
            }
        )
        .withColumn(
            "days_on",
            expr(
                f"explode(sequence(0, least({WEEK_DAYS}, datediff(next_day, day)) - 1))"
            ),
        )
        .groupBy(date_add("day", "days_on").alias("activity_date"))
        .agg(
            expr("count_if(days_on = 0) AS daily_users"),
            expr("count(*) AS weekly_users"),
            expr("count_if(days_on = 0 AND is_first) AS new_users"),
        )
        .filter("daily_users > 0")
    )


def retention(raw: Clickstream) -> DataFrame:
    """Compute day-N retention for user cohorts defined by date of first activity."""
    return (
        _get_active_days(raw)
        .withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_custom_id"))
        )
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("days_since"))
        .agg(count("*").alias("users"))
        .withColumn(
            "cohort_size", F.max("users").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", expr("users / cohort_size"))
    )


def _get_active_days(raw: Clickstream) -> DataFrame:
    """Return each user's distinct active UTC dates, which limits per-user windows to one row per day."""
    click_days = (
        raw.events.select("click_id", to_date("event_time").alias("day"))
        .dropna()
        .distinct()
    )
    return (
        click_days.join(raw.users, "click_id")
        .select("user_custom_id", "day")
        .distinct()
    )
