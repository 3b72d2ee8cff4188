"""Approximate queries over the raw tables in ``data_dir``, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics import estimates
from trailmart.clickstream import Clickstream
from trailmart.schemas import DASHBOARD_FILTERS
from trailmart.sources.tables import read_table
from trailmart.storage.warehouse import Warehouse


def approx_hourly_source_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users by hour and source."""
    return estimates.estimate_hourly_users(
        estimates.build_user_sketches(Clickstream.from_folder(spark, data_dir))
    )


def approx_users_any_range(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write hourly user sketches, then estimate distinct users per filter selection using only those sketches."""
    sketch_table = Warehouse(spark, warehouse_dir).table(estimates.USER_SKETCHES)
    sketch_table.overwrite(
        estimates.build_user_sketches(Clickstream.from_folder(spark, data_dir))
    )
    return estimates.estimate_users_per_selection(
        sketch_table.read(), read_table(spark, data_dir, DASHBOARD_FILTERS)
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of sources to identify redundant ad spend."""
    return estimates.estimate_source_overlap(Clickstream.from_folder(spark, data_dir))


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: full URLs that account for at least 0.5% of traffic."""
    return estimates.find_heavy_hitter_urls(Clickstream.from_folder(spark, data_dir))


def approx_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile times from a click's first page to its first purchase, by device type."""
    return estimates.estimate_time_to_purchase(Clickstream.from_folder(spark, data_dir))
