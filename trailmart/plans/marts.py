"""Rebuild marts from the warehouse's raw tables, falling back to ``data_dir`` if it has none.

Each query reads back and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmart.marts.definitions import (
    CAMPAIGN_PURCHASES,
    EVENTS,
    LEADING_PAGES,
    MARTS,
    REGION_BUYERS,
    SOURCE_USERS,
    Mart,
    stack_marts,
)
from trailmart.marts.rebuild import rebuild_mart
from trailmart.models.automation import HUMAN_EVENTS
from trailmart.plans.inputs import build_marts, read_raw_tables
from trailmart.storage.warehouse import Warehouse


def browser_device_hourly_events_agg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count events and purchases by hour, browser and device type."""
    return _rebuild_and_read(spark, data_dir, warehouse_dir, EVENTS)


def browser_device_hourly_buy_leading_pages_agg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count product views preceding a purchase by the same user, grouped by hour, page, browser and device type."""
    return _rebuild_and_read(spark, data_dir, warehouse_dir, LEADING_PAGES)


def source_campaign_buy_events_agg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count purchases by hour, traffic source and campaign."""
    return _rebuild_and_read(spark, data_dir, warehouse_dir, CAMPAIGN_PURCHASES)


def hourly_sources_users_agg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct users by hour and traffic source."""
    return _rebuild_and_read(spark, data_dir, warehouse_dir, SOURCE_USERS)


def hourly_country_regions_users_agg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct buyers by hour, country and region."""
    return _rebuild_and_read(spark, data_dir, warehouse_dir, REGION_BUYERS)


def rebuild_all_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all five marts from one snapshot of the raw tables and return their union, labelled by ``mart``."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_marts(warehouse, data_dir, MARTS)
    return stack_marts({mart: warehouse.table(mart).read() for mart in MARTS})


def human_events_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a separate events mart that excludes bot traffic (monitors and crawlers)."""
    warehouse = Warehouse(spark, warehouse_dir)
    return rebuild_mart(warehouse, read_raw_tables(warehouse, data_dir), HUMAN_EVENTS)


def _rebuild_and_read(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, mart: Mart
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    build_marts(warehouse, data_dir, [mart])
    return warehouse.table(mart).read()
