"""Data quality checks for the raw tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics import quality
from trailmart.clickstream import Clickstream


def join_coverage_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per file that the marts drop because they have no matching location, device or geo row."""
    return quality.join_coverage(Clickstream.from_folder(spark, data_dir))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events, which inflate mart counts."""
    return quality.find_duplicate_events(Clickstream.from_folder(spark, data_dir))


def conflicting_click_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks with conflicting device or geo rows, where the row kept by deduplication affects the marts."""
    return quality.find_conflicting_clicks(Clickstream.from_folder(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in days from event date to file date, to size the lookback window for daily runs."""
    return quality.compute_arrival_delays(Clickstream.from_folder(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's null, blank and distinct counts and maximum length."""
    return quality.profile_columns(Clickstream.from_folder(spark, data_dir))


def reconcile_mart_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hourly purchase counts underlying the campaign, device and region marts."""
    return quality.reconcile_purchases(Clickstream.from_folder(spark, data_dir))


def reconcile_leading_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the leading-pages mart's per-page error from sorting timestamp strings and merging anonymous users."""
    return quality.reconcile_leading_pages(Clickstream.from_folder(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with under half or over twice the baseline event count to detect outages, missing files and spikes."""
    return quality.detect_hourly_anomalies(Clickstream.from_folder(spark, data_dir))
