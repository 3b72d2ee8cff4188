"""User segmentation by visit, browsing and purchase activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, lit, log1p, stddev_pop

from trailmart.clickstream import Clickstream
from trailmart.functions.pages import is_product_page, is_purchase
from trailmart.storage.scratch import materialize

ACTIVITY_COLUMNS = ("click_count", "view_count", "product_views", "purchases")
NUM_SEGMENTS = 5
NUM_RESTARTS = 2
MAX_ITERATIONS = 30


def aggregate_user_activity(raw: Clickstream) -> DataFrame:
    """Compute the ``ACTIVITY_COLUMNS`` for every signed-in user with at least one view."""
    return (
        raw.views()
        .groupBy("click_id")
        .agg(
            lit(1).alias("click_count"),
            count("*").alias("view_count"),
            count_if(is_product_page()).alias("product_views"),
            count_if(is_purchase()).alias("purchases"),
        )
        .join(raw.users, "click_id")
        .groupBy("user_custom_id")
        .agg(*(F.sum(column).alias(column) for column in ACTIVITY_COLUMNS))
    )


def segment_users(raw: Clickstream, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each user's activity counts and ``segment``, assigned by k-means on the standardised log counts."""
    users = materialize(aggregate_user_activity(raw))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    feature_vector = _standardise_features(users)
    # Most users share their counts with many others, so run k-means on the distinct points, weighted by user count.
    points = materialize(
        users.groupBy(*ACTIVITY_COLUMNS).agg(count("*").alias("users"))
    ).withColumn("point", feature_vector)
    best_model = min(
        (_fit_kmeans(points, num_segments, seed) for seed in range(NUM_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(users.withColumn("point", feature_vector)).drop("point")


def _standardise_features(users: DataFrame) -> Column:
    log_counts = [log1p(column) for column in ACTIVITY_COLUMNS]
    stats = users.select(
        *(array(avg(log_count), stddev_pop(log_count)) for log_count in log_counts)
    ).first()
    z_scores = [
        (log_count - mean) / stddev if stddev else lit(0.0)
        for log_count, (mean, stddev) in zip(log_counts, stats)
    ]
    return array_to_vector(array(*z_scores))


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    column_params = {
        "featuresCol": "point",
        "weightCol": "users",
        "predictionCol": "segment",
    }
    return KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-3, **column_params
    ).fit(points)
