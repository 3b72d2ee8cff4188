"""Event-, click- and purchase-level queries over the raw tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics import events
from trailmart.clickstream import Clickstream
from trailmart.storage.warehouse import Warehouse


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each browser row's timestamp string with its parsed UTC time and hour, or nulls if parsing fails."""
    return Clickstream.from_folder(spark, data_dir).events.select(
        "event_id", "event_timestamp", "event_time", "hour"
    )


def device_per_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate device rows to one per click to avoid join fan-out."""
    return events.deduplicate_device_rows(Clickstream.from_folder(spark, data_dir))


def geo_per_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate geo rows to one per click to avoid join fan-out."""
    return events.deduplicate_geo_rows(Clickstream.from_folder(spark, data_dir))


def enriched_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return a denormalized events table with page, campaign, device, user and geo attributes."""
    table = Warehouse(spark, warehouse_dir).table(events.ENRICHED_EVENTS)
    table.overwrite(events.enrich_events(Clickstream.from_folder(spark, data_dir)))
    return table.read()


def purchase_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user's events with the group number of the purchase they precede."""
    return events.assign_purchase_groups(Clickstream.from_folder(spark, data_dir))


def purchase_segment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, collect the product pages viewed since the user's previous purchase."""
    return events.collect_pages_before_purchase(
        Clickstream.from_folder(spark, data_dir)
    )
