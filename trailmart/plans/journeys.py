"""User journey and conversion queries over the raw tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmart.analytics import attribution, graphs, journeys
from trailmart.clickstream import Clickstream


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to sources using first-touch, last-touch and linear models with a 7-day lookback."""
    return attribution.attribute_purchases(Clickstream.from_folder(spark, data_dir))


def source_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of conversions lost when each source is removed from user journeys."""
    return attribution.compute_removal_effects(Clickstream.from_folder(spark, data_dir))


def last_product_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by the last product page viewed before the purchase."""
    return journeys.count_purchases_by_last_product(
        Clickstream.from_folder(spark, data_dir)
    )


def top_purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common three-page paths leading to a purchase."""
    return journeys.get_top_purchase_paths(Clickstream.from_folder(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks reaching each funnel stage (product page, cart, payment, purchase) by device type."""
    return journeys.funnel(Clickstream.from_folder(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's page views across clicks and devices with a 30-minute inactivity timeout."""
    return journeys.sessionize_user_views(Clickstream.from_folder(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities, including exits."""
    return journeys.transitions(Clickstream.from_folder(spark, data_dir).views())


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of product pages viewed in the same click."""
    return journeys.viewed_together(Clickstream.from_folder(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the shop's pages and their external referrers."""
    return graphs.compute_page_rank(Clickstream.from_folder(spark, data_dir))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a purchase from each page in any number of steps."""
    return graphs.compute_purchase_probabilities(
        Clickstream.from_folder(spark, data_dir)
    )
