"""Audience reach, activity and retention queries over the raw tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics import audience, graphs
from trailmart.clickstream import Clickstream


def exact_user_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count and share of distinct users per source. Summing hourly counts would overcount."""
    return audience.compute_source_reach(Clickstream.from_folder(spark, data_dir))


def region_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and distinct buyers per region, per country and in total."""
    return audience.rollup_buyers(Clickstream.from_folder(spark, data_dir))


def local_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by weekday and hour in each visitor's local time zone."""
    return audience.local_activity(Clickstream.from_folder(spark, data_dir))


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-to-purchase conversion rate per source and campaign."""
    return audience.compute_campaign_conversion(
        Clickstream.from_folder(spark, data_dir)
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, rolling seven-day active and new users per date."""
    return audience.count_active_users(Clickstream.from_folder(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by cohort and days since first activity."""
    return audience.retention(Clickstream.from_folder(spark, data_dir))


def stitch_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve logins and cookies that are linked by co-occurrence, directly or transitively, into one identity."""
    return graphs.resolve_identities(Clickstream.from_folder(spark, data_dir))
