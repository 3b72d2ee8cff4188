"""Dashboard queries, using the saved filter selections in ``data_dir``.

Queries read the marts stored in the warehouse without modifying them. Any required mart that does not exist yet
is built first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmart.dashboard import charts
from trailmart.dashboard.board import Dashboard
from trailmart.dashboard.filters import zip_combinations
from trailmart.marts.definitions import (
    CAMPAIGN_PURCHASES,
    EVENTS,
    LEADING_PAGES,
    MARTS,
    REGION_BUYERS,
    Mart,
)
from trailmart.plans.inputs import build_missing_marts
from trailmart.schemas import DASHBOARD_FILTERS
from trailmart.sources.tables import read_table
from trailmart.storage.warehouse import Warehouse


def chart_events_per_hour(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return hourly event counts to identify traffic peaks."""
    return _load_chart(spark, data_dir, warehouse_dir, charts.EVENTS_PER_HOUR)


def chart_purchases_per_hour(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return hourly purchase counts, including hours with events but no purchases."""
    return _load_chart(spark, data_dir, warehouse_dir, charts.PURCHASES_PER_HOUR)


def chart_top_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 10 product pages by views preceding a purchase."""
    return _load_chart(spark, data_dir, warehouse_dir, charts.TOP_PAGES)


def chart_events_by_browser_device(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return event counts by hour, browser and device type."""
    return _load_chart(spark, data_dir, warehouse_dir, charts.EVENTS_BY_BROWSER_DEVICE)


def chart_purchases_by_browser_device(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return purchase counts by browser and device type."""
    return _load_chart(
        spark, data_dir, warehouse_dir, charts.PURCHASES_BY_BROWSER_DEVICE
    )


def chart_top_pages_by_browser_device(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 10 combinations of product page, device type and browser by views preceding a purchase."""
    return _load_chart(
        spark, data_dir, warehouse_dir, charts.TOP_PAGES_BY_BROWSER_DEVICE
    )


def chart_purchases_by_source_campaign(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return purchase counts by source and campaign, with per-source totals."""
    return _load_chart(
        spark, data_dir, warehouse_dir, charts.PURCHASES_BY_SOURCE_CAMPAIGN
    )


def chart_user_share_by_source(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each source's share of the summed hourly user counts."""
    return _load_chart(spark, data_dir, warehouse_dir, charts.USER_SHARE_BY_SOURCE)


def chart_top_regions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 10 region names by summed hourly buyer counts."""
    return _load_chart(spark, data_dir, warehouse_dir, charts.TOP_REGIONS)


def dashboard_default_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all nine charts for the default time range: the last 24 hours of each chart's mart."""
    return _load_dashboard(spark, data_dir, warehouse_dir, *MARTS).view().drop("rank")


def dashboard_selected_views(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all nine charts for each saved filter selection."""
    selections = read_table(spark, data_dir, DASHBOARD_FILTERS)
    return (
        _load_dashboard(spark, data_dir, warehouse_dir, *MARTS)
        .views(selections)
        .drop("rank")
    )


def dashboard_filter_options(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the drop-down options for the browser, device type, source and campaign filters."""
    return _load_dashboard(spark, data_dir, warehouse_dir, *MARTS).filter_options()


def filter_browser_device(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return hourly event and purchase counts for each selection of time range, browsers and device types."""
    selections = read_table(spark, data_dir, DASHBOARD_FILTERS)
    return _load_dashboard(spark, data_dir, warehouse_dir, EVENTS).hourly_activity(
        selections
    )


def filter_source_campaign(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return purchase counts by source and campaign for each selection of time range, sources and campaigns."""
    selections = read_table(spark, data_dir, DASHBOARD_FILTERS)
    return _load_dashboard(
        spark, data_dir, warehouse_dir, CAMPAIGN_PURCHASES
    ).campaign_purchases(selections)


def cross_filter_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the matching row count and measure total per filter selection for each of the five marts."""
    selections = read_table(spark, data_dir, DASHBOARD_FILTERS)
    return _load_dashboard(spark, data_dir, warehouse_dir, *MARTS).cross_filter(
        selections
    )


def filter_browser_device_combinations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Zip each selection's browser and device type lists into pairs and filter the six applicable charts by them."""
    selections = read_table(spark, data_dir, DASHBOARD_FILTERS)
    zipped = selections.select(
        "filter_id",
        "time_from",
        "time_to",
        zip_combinations("browsers", "device_types"),
    )
    marts = (EVENTS, LEADING_PAGES)
    return _load_dashboard(spark, data_dir, warehouse_dir, *marts).views(zipped, marts)


def cross_filter_chart_picks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cross-filter the related charts by each row of the three top-10 charts."""
    dashboard = _load_dashboard(
        spark, data_dir, warehouse_dir, EVENTS, LEADING_PAGES, REGION_BUYERS
    )
    group_keys = ("picked_chart", "picked_rank")
    chart_selections = [
        dashboard.chart(chart).selectExpr(
            f"'{chart.name}' AS picked_chart", "rank AS picked_rank", *chart.dimensions
        )
        for chart in charts.CHARTS
        if chart.top
    ]
    return dashboard.picked_views(chart_selections, group_keys)


def export_chart_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export purchase counts by source and campaign to a single CSV file and read it back."""
    chart = charts.PURCHASES_BY_SOURCE_CAMPAIGN
    return _load_dashboard(spark, data_dir, warehouse_dir, chart.mart).export(
        chart, columns=[*chart.dimensions, chart.value]
    )


def export_dashboard_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export all nine charts to CSV with all displayed columns and read the files back."""
    return _load_dashboard(spark, data_dir, warehouse_dir, *MARTS).export_all()


def _load_chart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, chart: charts.Chart
) -> DataFrame:
    return _load_dashboard(spark, data_dir, warehouse_dir, chart.mart).chart(chart)


def _load_dashboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *marts: Mart
) -> Dashboard:
    warehouse = Warehouse(spark, warehouse_dir)
    build_missing_marts(warehouse, data_dir, marts)
    return Dashboard(warehouse)
