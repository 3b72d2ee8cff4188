"""Model queries over the raw tables in ``data_dir``. Those that take a ``split`` train only on earlier data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from trailmart.clickstream import Clickstream
from trailmart.models import (
    automation,
    forecast,
    propensity,
    recommendations,
    labelled_clicks,
    segments,
)
from trailmart.schemas import CLICK_LABELS
from trailmart.sources.tables import read_table
from trailmart.storage.warehouse import Warehouse

# Default end of the training period, in UTC.
TRAIN_TEST_CUTOFF = datetime(2025, 10, 24)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    split: datetime = TRAIN_TEST_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the predicted purchase probability and actual outcome for each click at or after ``split``."""
    model_store = Warehouse(spark, warehouse_dir).model("purchase_propensity")
    return propensity.train_and_score(
        Clickstream.from_folder(spark, data_dir), model_store, split
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by visit, browsing and purchase activity."""
    return segments.segment_users(Clickstream.from_folder(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Recommend five products per user, excluding those the user viewed before ``split``."""
    return recommendations.recommend_products(
        Clickstream.from_folder(spark, data_dir), split
    )


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Forecast hourly events by device type for the week starting at ``split``, using the previous three weeks."""
    return forecast.forecast_week(Clickstream.from_folder(spark, data_dir), split)


def detect_automated_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each click for bot activity (monitors and crawlers) and include the contributing signals."""
    return automation.score_clicks(Clickstream.from_folder(spark, data_dir))


def classify_outlet_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each outlet click is automated, training on labelled clicks with a 20% holdout."""
    is_holdout = crc32("click_id") % 5 == 0
    train_labels = read_table(spark, data_dir, CLICK_LABELS).filter(~is_holdout)
    predictions = labelled_clicks.predict_automation(
        Clickstream.from_folder(spark, data_dir, "outlet"), train_labels
    )
    return predictions.withColumns(
        {
            "is_automated": col("probability") >= automation.AUTOMATION_THRESHOLD,
            "held_out": is_holdout,
        }
    )
