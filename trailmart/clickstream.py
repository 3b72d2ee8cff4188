"""Data model and joins for the four raw clickstream tables.

An event has a browser row (timestamp and click ID) and a location row (page and marketing tags). A click
represents one visit and has device rows (with the user ID) and geo rows. Any row may be missing or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from trailmart.functions.times import event_time, floor_to_hour
from trailmart.operators.grouping import first_row_per_key, union_with_label
from trailmart.operators.joins import bloom_filter
from trailmart.operators.skew import HotKeys, find_hot_keys, lookup_join
from trailmart.schemas import BROWSER, DEVICE, GEO, LOCATION, RawTable
from trailmart.sources.tables import read_table
from trailmart.storage.scratch import materialize

# When a click has conflicting rows, keep the first in this sort order so that deduplication is deterministic.
DEVICE_DEDUP_ORDER = ("device_type", "user_custom_id")
GEO_DEDUP_ORDER = ("geo_country", "geo_region_name")

VIEW_ORDER = ("event_time", "event_id", "page_url_path")


class Clickstream:
    """A snapshot of the raw tables. ``table_reader`` is called once per table, on first access."""

    def __init__(self, table_reader: Callable[[RawTable], DataFrame]):
        self.table = cache(table_reader)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, table_prefix: str = "raw"
    ) -> Clickstream:
        """Create a clickstream from the four tables in ``data_dir`` whose names start with ``table_prefix``."""
        return cls(
            lambda table: read_table(
                spark, data_dir, replace(table, name=f"{table_prefix}_{table.kind}")
            )
        )

    @property
    def browser(self) -> DataFrame:
        return self.table(BROWSER)

    @property
    def location(self) -> DataFrame:
        return self.table(LOCATION)

    @property
    def device(self) -> DataFrame:
        return self.table(DEVICE)

    @property
    def geo(self) -> DataFrame:
        return self.table(GEO)

    @cached_property
    def events(self) -> DataFrame:
        """The browser rows with ``event_time`` and ``hour`` added, both null if the timestamp cannot be parsed."""
        return self.browser.withColumn("event_time", event_time()).withColumn(
            "hour", floor_to_hour()
        )

    @cached_property
    def devices(self) -> DataFrame:
        """The device type and user, deduplicated to one row per click."""
        device_df = self.device.filter("click_id IS NOT NULL").select(
            "click_id", *DEVICE_DEDUP_ORDER
        )
        return first_row_per_key(device_df, "click_id", DEVICE_DEDUP_ORDER)

    @cached_property
    def users(self) -> DataFrame:
        """The user ID of each click, excluding anonymous clicks."""
        return self.devices.filter("user_custom_id IS NOT NULL").select(
            "click_id", "user_custom_id"
        )

    @cached_property
    def places(self) -> DataFrame:
        """The country and region, deduplicated to one row per click."""
        geo_df = self.geo.filter("click_id IS NOT NULL").select(
            "click_id", *GEO_DEDUP_ORDER
        )
        return first_row_per_key(geo_df, "click_id", GEO_DEDUP_ORDER)

    @cached_property
    def hot_events(self) -> HotKeys:
        """Skewed event IDs in the browser table, such as an event that a collector keeps retrying."""
        return find_hot_keys(self.browser, "event_id")

    @cached_property
    def hot_clicks(self) -> HotKeys:
        """Skewed click IDs in the browser table, such as one generated by a site monitor."""
        return find_hot_keys(self.browser, "click_id")

    @cached_property
    def hot_users(self) -> HotKeys:
        """Potentially skewed user IDs in the device table, such as the null ID shared by anonymous visitors."""
        return find_hot_keys(self.device, "user_custom_id")

    def all_rows(self) -> DataFrame:
        """Union all four tables, labelling rows with ``raw_table`` and filling missing columns with nulls."""
        return union_with_label(
            {
                table.name: self.table(table)
                for table in (BROWSER, LOCATION, DEVICE, GEO)
            },
            "raw_table",
        )

    def pairs(
        self, *page_columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        """Join ``events`` to the ``page_columns`` of the location rows that match ``where``.

        Location rows are pre-aggregated by event ID and these columns, with their count in ``copies``. An event
        delivered n times therefore produces n rows, distributed across tasks, instead of n squared.
        """
        location = self.location if where is None else self.location.filter(where)
        page_counts = location.groupBy("event_id", *page_columns).agg(
            count("*").alias("copies")
        )
        return lookup_join(
            self.events.filter("event_id IS NOT NULL"),
            page_counts,
            self.hot_events,
            spread_by=(),
        )

    def views(self, where: Column | None = None) -> DataFrame:
        """Return deduplicated page views with a non-null click ID, event time and path."""
        return (
            self.pairs("page_url_path", where=where)
            .select("click_id", *VIEW_ORDER)
            .dropna()
            .distinct()
        )

    def for_reuse(self, joined_df: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from ``pairs`` so it can be reused without recomputing the join."""
        return materialize(joined_df)

    def replacing(self, overrides: Mapping[RawTable, DataFrame]) -> Clickstream:
        """Return a copy of this clickstream with the tables in ``overrides`` replaced."""
        return Clickstream(
            lambda table: overrides[table] if table in overrides else self.table(table)
        )

    def around(self, browser_batch: DataFrame) -> Clickstream:
        """Return a clickstream scoped to a batch of browser rows.

        The other tables are Bloom-filtered at scan time, so join shuffles are proportional to the batch size.
        """

        def read_filtered_table(table: RawTable) -> DataFrame:
            if table is BROWSER:
                return browser_batch
            return bloom_filter(
                self.table(table),
                browser_batch,
                "event_id" if table is LOCATION else "click_id",
            )

        return Clickstream(read_filtered_table)
