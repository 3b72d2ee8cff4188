"""Definitions of the nine charts. Each sums one mart measure, grouped by the chart's dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.marts.definitions import (
    CAMPAIGN_PURCHASES,
    EVENTS,
    LEADING_PAGES,
    REGION_BUYERS,
    SOURCE_USERS,
    Mart,
)
from trailmart.operators.grouping import top_n, top_n_per_group, with_share, with_total


@dataclass(frozen=True)
class Chart:
    """A chart that sums a mart's ``measure`` into the column named by ``value``.

    ``top`` limits the result to the top N ranked rows. ``share`` names the column for each row's fraction of the
    total, and ``bar_total`` names the column for the subtotal by first dimension (the height of a stacked bar).
    """

    name: str
    mart: Mart
    dimensions: tuple[str, ...]
    measure: str
    value: str
    top: int | None = None
    share: str | None = None
    bar_total: str | None = None

    def values(
        self, mart_df: DataFrame, group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Sum the measure by the chart's dimensions and apply any top-N limit, separately per ``group_columns``."""
        totals = mart_df.groupBy(*group_columns, *self.dimensions).agg(
            F.sum(self.measure).alias(self.value)
        )
        if self.top and group_columns:
            return top_n_per_group(
                totals, group_columns, self.value, self.dimensions, self.top
            )
        return (
            top_n(totals, self.value, self.dimensions, self.top) if self.top else totals
        )

    def compute(self, mart_df: DataFrame) -> DataFrame:
        """Compute ``values`` and add the share and bar total columns, if configured."""
        chart_df = self.values(mart_df)
        if self.share:
            chart_df = with_share(chart_df, (), self.value, self.share)
        if self.bar_total:
            chart_df = with_total(
                chart_df, self.dimensions[:1], self.value, self.bar_total
            )
        return chart_df


EVENTS_PER_HOUR = Chart(
    "chart_events_per_hour", EVENTS, ("hour",), "total_event_count", "total_events"
)
PURCHASES_PER_HOUR = Chart(
    "chart_purchases_per_hour", EVENTS, ("hour",), "buy_cnt", "purchases"
)
TOP_PAGES = Chart(
    "chart_top_pages", LEADING_PAGES, ("page_url",), "cnt", "total_buys", top=10
)
EVENTS_BY_BROWSER_DEVICE = Chart(
    "chart_events_by_browser_device",
    EVENTS,
    ("hour", "browser_name", "device_type"),
    "total_event_count",
    "events",
)
PURCHASES_BY_BROWSER_DEVICE = Chart(
    "chart_purchases_by_browser_device",
    EVENTS,
    ("browser_name", "device_type"),
    "buy_cnt",
    "purchases",
)
TOP_PAGES_BY_BROWSER_DEVICE = Chart(
    "chart_top_pages_by_browser_device",
    LEADING_PAGES,
    ("page_url", "device_type", "browser_name"),
    "cnt",
    "buy_events",
    top=10,
)
PURCHASES_BY_SOURCE_CAMPAIGN = Chart(
    "chart_purchases_by_source_campaign",
    CAMPAIGN_PURCHASES,
    ("utm_source", "utm_campaign"),
    "cnt",
    "purchases",
    bar_total="source_purchases",
)

# These two charts sum hourly distinct counts, so a user is counted once for every hour they were active in.
USER_SHARE_BY_SOURCE = Chart(
    "chart_user_share_by_source",
    SOURCE_USERS,
    ("utm_source",),
    "cnt_users",
    "user_hours",
    share="share",
)
TOP_REGIONS = Chart(
    "chart_top_regions",
    REGION_BUYERS,
    ("geo_region_name",),
    "cnt_users",
    "buyer_hours",
    top=10,
)

CHARTS = (
    EVENTS_PER_HOUR,
    PURCHASES_PER_HOUR,
    TOP_PAGES,
    EVENTS_BY_BROWSER_DEVICE,
    PURCHASES_BY_BROWSER_DEVICE,
    TOP_PAGES_BY_BROWSER_DEVICE,
    PURCHASES_BY_SOURCE_CAMPAIGN,
    USER_SHARE_BY_SOURCE,
    TOP_REGIONS,
)
