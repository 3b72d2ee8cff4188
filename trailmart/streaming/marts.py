"""Streaming jobs that incrementally maintain the five marts. Each converges to the result of a full rebuild.

Static tables are filtered to the micro-batch's IDs at scan time, so shuffle volume is proportional to batch size.
The marts and state tables with an hour column are partitioned by day: a batch reads only the partitions for its
own event dates and writes only the rows that changed.
"""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, greatest, lit, when

from trailmart.clickstream import GEO_DEDUP_ORDER, Clickstream
from trailmart.functions.pages import is_product_page, is_purchase
from trailmart.functions.times import event_time, floor_to_hour
from trailmart.marts import definitions as marts
from trailmart.operators.copies import deduplicate_within_batches
from trailmart.operators.grouping import first_row_per_key, nulls_last_key, union_all
from trailmart.operators.joins import join_null_safe, bloom_filter, semi_join
from trailmart.operators.skew import find_hot_keys, lookup_join
from trailmart.schemas import TableSpec
from trailmart.session import run_concurrently
from trailmart.storage.scratch import materialize
from trailmart.storage.warehouse import Warehouse
from trailmart.streaming.job import MicroBatchJob

_EVENT_ORDER_TYPE = "struct<no_event_timestamp: boolean, event_timestamp: string, no_event_id: boolean, event_id: string>"

LAST_PURCHASES = TableSpec(
    "last_purchases",
    {"user_custom_id": "string", "last_purchase": _EVENT_ORDER_TYPE},
    ("user_custom_id",),
)
PENDING_VIEWS = TableSpec(
    "waiting_views",
    {
        "user_custom_id": "string",
        "turn": _EVENT_ORDER_TYPE,
        "hour": "timestamp_ntz",
        "page_url": "string",
        "browser_name": "string",
        "device_type": "string",
        "batch_id": "bigint",
        "copies": "bigint",
    },
    key=(
        "user_custom_id",
        "turn",
        "hour",
        "page_url",
        "browser_name",
        "device_type",
        "batch_id",
    ),
)
SEEN_USERS = TableSpec(
    "seen_users",
    {"hour": "timestamp_ntz", "utm_source": "string", "user_custom_id": "string"},
)
PURCHASE_HOURS = TableSpec(
    "buying_hours",
    {"click_id": "string", "hour": "timestamp_ntz", "user_custom_id": "string"},
)
GEOLOCATED_PURCHASES = TableSpec(
    "placed_purchases",
    PURCHASE_HOURS.columns | dict.fromkeys(GEO_DEDUP_ORDER, "string"),
    key=tuple(PURCHASE_HOURS.columns),
)


class MartStream(MicroBatchJob):
    spec: ClassVar[marts.Mart]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.mart = self.home.table(self.spec, by_day="hour")

    def result(self) -> DataFrame:
        return self.mart.read()


class BrowserMartStream(MartStream):
    """Base class for marts updated from a stream of browser rows. The other tables of ``raw`` are treated as static."""

    def __init__(self, warehouse: Warehouse, raw: Clickstream):
        super().__init__(warehouse)
        self.raw = raw

    def prepare(self, browser: DataFrame) -> DataFrame:
        return browser.select("click_id", "event_id", "event_timestamp", "browser_name")


class EventsMartStream(BrowserMartStream):
    """Aggregates each batch and adds the result to the stored mart, since the counts are additive."""

    name = "events_mart"
    spec = marts.EVENTS

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.mart.add_counts(self.spec.build(self.raw.around(batch)), batch_id)


class LeadingPagesStream(BrowserMartStream):
    """Counts a product view immediately if the user has a later purchase, or keeps it pending until one arrives.

    Pending views are stored as rows rather than one array per user, because all anonymous visitors share one user
    key. A user's last purchase only moves forward in time, so views are removed from the table once attributed.
    """

    name = "leading_pages_mart"
    spec = marts.LEADING_PAGES

    def update(self, batch: DataFrame, batch_id: int) -> None:
        raw = self.raw.around(batch)
        purchases_table = self.home.table(LAST_PURCHASES)
        pending_table = self.home.table(PENDING_VIEWS)
        views = marts.journey_views(raw, is_product_page() | is_purchase())
        views = materialize(
            lookup_join(views, raw.devices, raw.hot_clicks).drop("click_id")
        )
        last_purchases = materialize(
            self._standings(views, purchases_table.read(before=batch_id))
        )
        updated_purchases = last_purchases.filter(
            "NOT last_purchase <=> known_purchase"
        )

        product_views = views.filter(is_product_page("page_url")).withColumn(
            "batch_id", lit(batch_id)
        )
        pending = materialize(
            bloom_filter(
                pending_table.read(before=batch_id), updated_purchases, "user_custom_id"
            )
        )
        flagged_views = attribute_views(
            product_views.unionByName(pending), last_purchases
        )
        new_or_credited = materialize(
            flagged_views.filter(f"credited OR batch_id = {batch_id}")
        )
        pending_view_changes = (
            new_or_credited.filter(f"credited != (batch_id = {batch_id})")
            .groupBy(
                *PENDING_VIEWS.key, expr("if(credited, 'delete', 'insert') AS action")
            )
            .agg(F.sum("copies").alias("copies"))
        )
        run_concurrently(
            self.spark,
            lambda: purchases_table.upsert(updated_purchases, batch_id),
            lambda: pending_table.merge(pending_view_changes, batch_id),
            lambda: self.mart.add_counts(
                marts.count_page_views(new_or_credited.filter("credited")), batch_id
            ),
        )

    @staticmethod
    def _standings(views: DataFrame, stored_purchases: DataFrame) -> DataFrame:
        """Return the last purchase of each user in the batch, both before and after applying the batch."""
        purchase_sort_key = when(is_purchase("page_url"), col("turn"))
        batch_purchases = views.groupBy("user_custom_id").agg(
            F.max(purchase_sort_key).alias("last_purchase")
        )
        existing = bloom_filter(
            stored_purchases, views, "user_custom_id"
        ).withColumnRenamed("last_purchase", "known_purchase")
        joined = join_null_safe(batch_purchases, existing, ["user_custom_id"], "left")
        return joined.withColumn(
            "last_purchase", greatest("last_purchase", "known_purchase")
        )


def attribute_views(views: DataFrame, last_purchases: DataFrame) -> DataFrame:
    """Flag each new or pending view as ``credited`` if it is at or before the user's last purchase.

    The join handles skew by spreading users with many pending views across tasks.
    """
    joined = lookup_join(
        views, last_purchases, find_hot_keys(views, "user_custom_id"), nulls_match=True
    )
    return joined.selectExpr(
        *views.columns, "coalesce(turn <= last_purchase, false) AS credited"
    )


class SourceUsersStream(BrowserMartStream):
    """Maintains distinct user counts per hour and source by counting only each user's first visit in the group."""

    name = "source_users_mart"
    spec = marts.SOURCE_USERS

    def update(self, batch: DataFrame, batch_id: int) -> None:
        seen_table = self.home.table(SEEN_USERS, by_day="hour")
        visits = materialize(marts.source_visits(self.raw.around(batch)).distinct())
        existing = bloom_filter(
            seen_table.read(batch_id, seen_table.days_of(visits)),
            visits,
            *visits.columns,
        )
        new_visits = join_null_safe(visits, existing, visits.columns, "left_anti")
        counts = new_visits.groupBy(*self.spec.key).agg(
            count("user_custom_id").alias("cnt_users")
        )
        run_concurrently(
            self.spark,
            lambda: seen_table.append(new_visits, batch_id),
            lambda: self.mart.add_counts(counts, batch_id),
        )


class CampaignPurchasesStream(MartStream):
    """Stream-stream join of browser and location rows. Either side may arrive first, with unbounded delay."""

    name = "campaign_purchases_mart"
    spec = marts.CAMPAIGN_PURCHASES

    def prepare(self, browser: DataFrame, location: DataFrame) -> DataFrame:
        event_hours = browser.withColumn("event_time", event_time()).select(
            "event_id", floor_to_hour().alias("hour")
        )
        purchases = location.filter(is_purchase()).select(
            "event_id", "utm_source", "utm_campaign"
        )
        return (
            deduplicate_within_batches(
                event_hours, event_hours.columns, "browser_copies"
            )
            .join(
                deduplicate_within_batches(
                    purchases, purchases.columns, "location_copies"
                ),
                "event_id",
            )
            .selectExpr(*self.spec.key, "browser_copies * location_copies AS cnt")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.mart.add_counts(
            batch.groupBy(*self.spec.key).agg(F.sum("cnt").alias("cnt")), batch_id
        )


class RegionBuyersStream(MartStream):
    """Maintains buyer counts per region from a stream of geo rows.

    A row that sorts earlier by ``GEO_DEDUP_ORDER`` replaces its click's location, and the counts for that click's
    purchase hours are recomputed.
    """

    name = "region_buyers_mart"
    spec = marts.REGION_BUYERS

    def __init__(self, warehouse: Warehouse, raw: Clickstream):
        super().__init__(warehouse)
        self.raw = raw

    def prepare(self, geo: DataFrame) -> DataFrame:
        return geo.filter("click_id IS NOT NULL").select("click_id", *GEO_DEDUP_ORDER)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        geolocated_table = self.home.table(GEOLOCATED_PURCHASES, by_day="hour")
        purchases = bloom_filter(self._purchases(), batch, "click_id")
        incoming = materialize(
            purchases.join(
                first_row_per_key(batch, "click_id", GEO_DEDUP_ORDER), "click_id"
            )
        )
        affected_hours = materialize(incoming.select("hour").distinct())
        existing = semi_join(
            geolocated_table.read(batch_id, geolocated_table.days_of(affected_hours)),
            affected_hours,
        )
        merged = materialize(
            union_all(
                [
                    existing.withColumn("is_new", lit(False)),
                    incoming.withColumn("is_new", lit(True)),
                ]
            )
            .groupBy(*GEOLOCATED_PURCHASES.key)
            .agg(F.min(nulls_last_key(GEO_DEDUP_ORDER, "is_new")).alias("least"))
            .select(*GEOLOCATED_PURCHASES.key, "least.*")
        )
        buyer_counts = merged.groupBy(*self.spec.key).agg(
            count_distinct("user_custom_id").alias("cnt_users")
        )
        run_concurrently(
            self.spark,
            lambda: geolocated_table.upsert(merged.filter("is_new"), batch_id),
            lambda: self.mart.replace_groups(affected_hours, buyer_counts, batch_id),
        )

    def _purchases(self) -> DataFrame:
        table = self.home.table(PURCHASE_HOURS)
        if not table.exists:
            table.overwrite(marts.buying_hours(self.raw))
        return table.read()
