"""Schemas and queries for the five marts.

A mart excludes events with no matching row in a table it requires. Duplicate deliveries are counted each time.
Null keys form their own group; the null hour holds events with unparseable timestamps.

When a mart needs only per-click totals, events are pre-aggregated before the device or geo join. This limits
skew: a hot click contributes only a few rows per hour to the join, regardless of its event count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from trailmart.clickstream import Clickstream
from trailmart.functions.pages import is_product_page, is_purchase
from trailmart.operators.grouping import nulls_last_key, union_with_label
from trailmart.operators.skew import lookup_join
from trailmart.schemas import TableSpec

# Views and purchases are ordered by the raw timestamp string, not by its parsed value.
JOURNEY_ORDER = ("event_timestamp", "event_id")


@dataclass(frozen=True, eq=False, kw_only=True)
class Mart(TableSpec):
    build: Callable[[Clickstream], DataFrame]

    @property
    def measure(self) -> str:
        """The name of the mart's primary measure column."""
        return self.values[0]


def events_by_browser_device(raw: Clickstream) -> DataFrame:
    """Count events and purchases per hour, browser and device type."""
    return (
        raw.pairs(is_purchase().alias("bought"))
        .groupBy("click_id", "hour", "browser_name")
        .agg(
            expr("sum(copies) AS events"),
            expr("sum(if(bought, copies, 0)) AS purchases"),
        )
        .join(raw.devices, "click_id")
        .groupBy("hour", "browser_name", "device_type")
        .agg(
            F.sum("events").alias("total_event_count"),
            F.sum("purchases").alias("buy_cnt"),
        )
    )


def journey_views(raw: Clickstream, condition: Column) -> DataFrame:
    """Return the page views matching ``condition``, with a ``turn`` sort key built from ``JOURNEY_ORDER``."""
    return (
        raw.pairs("page_url_path", where=condition)
        .filter("click_id IS NOT NULL")
        .withColumn("turn", nulls_last_key(JOURNEY_ORDER))
        .selectExpr(
            "click_id",
            "turn",
            "hour",
            "page_url_path AS page_url",
            "browser_name",
            "copies",
        )
    )


def count_page_views(views: DataFrame) -> DataFrame:
    return views.groupBy("hour", "page_url", "browser_name", "device_type").agg(
        F.sum("copies").alias("cnt")
    )


def last_purchases(purchases: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each user's ``last_purchase`` from the purchase rows of ``journey_views``. Null users form one group."""
    return (
        purchases.groupBy("click_id")
        .agg(F.max("turn").alias("turn"))
        .join(devices, "click_id")
        .groupBy("user_custom_id")
        .agg(F.max("turn").alias("last_purchase"))
    )


def count_leading_views(
    raw: Clickstream, product_views: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Count the ``journey_views`` at or before the user's last purchase, as given by ``last_purchases``."""
    buyer_clicks = lookup_join(raw.devices, buyers, raw.hot_users, nulls_match=True)
    return count_page_views(
        lookup_join(product_views, buyer_clicks, raw.hot_clicks).filter(
            "turn <= last_purchase"
        )
    )


def pages_leading_to_purchases(raw: Clickstream) -> DataFrame:
    """Count product views followed by a purchase from the same user, at any later time and in any click.

    Comparing each view with the user's last purchase is sufficient, which avoids sorting events per user.
    Views and purchases share a single join of browser and location rows.
    """
    views = raw.for_reuse(journey_views(raw, is_product_page() | is_purchase()))
    buyers = last_purchases(views.filter(is_purchase("page_url")), raw.devices)
    return count_leading_views(raw, views.filter(is_product_page("page_url")), buyers)


def purchases_by_campaign(raw: Clickstream) -> DataFrame:
    """Count purchases per hour, source and campaign, attributed by the purchase event's own UTM tags."""
    return (
        raw.pairs("utm_source", "utm_campaign", where=is_purchase())
        .groupBy("hour", "utm_source", "utm_campaign")
        .agg(F.sum("copies").alias("cnt"))
    )


def source_visits(raw: Clickstream) -> DataFrame:
    """Return one row per click, hour and source, with the click's nullable user id."""
    visits = raw.pairs("utm_source").select("click_id", "hour", "utm_source").distinct()
    return visits.join(raw.devices, "click_id").select(
        "hour", "utm_source", "user_custom_id"
    )


def users_by_source(raw: Clickstream) -> DataFrame:
    """Count distinct signed-in users per hour and source."""
    return (
        source_visits(raw)
        .groupBy("hour", "utm_source")
        .agg(count_distinct("user_custom_id").alias("cnt_users"))
    )


def buying_hours(raw: Clickstream) -> DataFrame:
    """Return one row per click and hour that has a purchase, with the click's nullable user id."""
    purchase_hours = (
        raw.pairs(where=is_purchase()).select("click_id", "hour").distinct()
    )
    return purchase_hours.join(raw.devices, "click_id").select(
        "click_id", "hour", "user_custom_id"
    )


def buyers_by_region(raw: Clickstream) -> DataFrame:
    """Count distinct signed-in buyers per hour, country and region."""
    return (
        buying_hours(raw)
        .join(raw.places, "click_id")
        .groupBy("hour", "geo_country", "geo_region_name")
        .agg(count_distinct("user_custom_id").alias("cnt_users"))
    )


def _define_hourly_mart(
    name: str,
    dimensions: list[str],
    measures: list[str],
    build: Callable[[Clickstream], DataFrame],
) -> Mart:
    columns = {
        "hour": "timestamp_ntz",
        **dict.fromkeys(dimensions, "string"),
        **dict.fromkeys(measures, "bigint"),
    }
    return Mart(name, columns, key=("hour", *dimensions), build=build)


EVENTS = _define_hourly_mart(
    "browser_device_hourly_events_agg",
    ["browser_name", "device_type"],
    ["total_event_count", "buy_cnt"],
    events_by_browser_device,
)
LEADING_PAGES = _define_hourly_mart(
    "browser_device_hourly_buy_leading_pages_agg",
    ["page_url", "browser_name", "device_type"],
    ["cnt"],
    pages_leading_to_purchases,
)
CAMPAIGN_PURCHASES = _define_hourly_mart(
    "source_campaign_buy_events_agg",
    ["utm_source", "utm_campaign"],
    ["cnt"],
    purchases_by_campaign,
)
SOURCE_USERS = _define_hourly_mart(
    "hourly_sources_users_agg", ["utm_source"], ["cnt_users"], users_by_source
)
REGION_BUYERS = _define_hourly_mart(
    "hourly_country_regions_users_agg",
    ["geo_country", "geo_region_name"],
    ["cnt_users"],
    buyers_by_region,
)

MARTS = (EVENTS, LEADING_PAGES, CAMPAIGN_PURCHASES, SOURCE_USERS, REGION_BUYERS)


def stack_marts(mart_dfs: Mapping[Mart, DataFrame], *extra_columns: str) -> DataFrame:
    """Union several marts into one DataFrame with ``mart``, all dimensions, ``extra_columns`` and all measures."""
    dimensions = dict.fromkeys(column for mart in mart_dfs for column in mart.key)
    measures = dict.fromkeys(column for mart in mart_dfs for column in mart.values)
    return union_with_label(
        {mart.name: df for mart, df in mart_dfs.items()}, "mart"
    ).select("mart", *dimensions, *extra_columns, *measures)
