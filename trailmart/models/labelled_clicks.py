"""Supervised bot detection from labelled clicks, for bots that the user agent does not identify."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    stddev,
)

from trailmart.clickstream import VIEW_ORDER, Clickstream
from trailmart.functions.pages import (
    CART_PATH,
    PAYMENT_PATH,
    is_product_page,
    is_purchase,
)
from trailmart.operators.ordered import with_lag_lead
from trailmart.operators.skew import lookup_join_stored
from trailmart.storage.scratch import materialize

NUM_TREES = 40
MAX_TREE_DEPTH = 8


def build_click_features(raw: Clickstream) -> DataFrame:
    """Build timing, page and IP/cookie sharing features for each click with views. Missing values are set to -1."""
    views = with_lag_lead(
        raw.views(), "click_id", VIEW_ORDER, "event_time", {"previous": -1}
    )
    log_gap = expr("log1p(timestampdiff(MILLISECOND, previous, event_time) / 1000)")
    path = col("page_url_path")
    view_features = views.groupBy("click_id").agg(
        count("*").alias("views"),
        avg(log_gap).alias("mean_pause"),
        stddev(log_gap).alias("pause_spread"),
        F.max(log_gap).alias("longest_pause"),
        avg(is_product_page().cast("int")).alias("product_share"),
        (count_distinct(path) / count("*")).alias("new_page_share"),
        avg(path.isin(CART_PATH, PAYMENT_PATH).cast("int")).alias("checkout_share"),
        (count_if(path == PAYMENT_PATH) - count_if(is_purchase())).alias(
            "failed_payments"
        ),
    )
    return (
        view_features.join(
            _count_clicks_sharing_value(raw.geo, "ip_address"), "click_id", "left"
        )
        .join(
            _count_clicks_sharing_value(raw.device, "user_domain_id"),
            "click_id",
            "left",
        )
        .join(raw.users.selectExpr("click_id", "1 AS signed_in"), "click_id", "left")
        .fillna(-1)
    )


def predict_automation(raw: Clickstream, labelled_clicks: DataFrame) -> DataFrame:
    """Predict each click's ``probability`` of being automated, using a random forest trained on the non-null labels."""
    features = materialize(build_click_features(raw))
    labels = labelled_clicks.selectExpr(
        "click_id", "double(is_automated) AS label"
    ).dropna()
    training_data = materialize(features.join(labels, "click_id"))
    if training_data.filter("label = 1").isEmpty():
        return features.selectExpr("click_id", "0d AS probability")
    assembler = VectorAssembler(
        inputCols=features.drop("click_id").columns, outputCol="features"
    )
    classifier = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=MAX_TREE_DEPTH, seed=0
    )
    predictions = (
        Pipeline(stages=[assembler, classifier]).fit(training_data).transform(features)
    )
    return predictions.select(
        "click_id", vector_to_array("probability")[1].alias("probability")
    )


def _count_clicks_sharing_value(df: DataFrame, column: str) -> DataFrame:
    """For each click, return the maximum number of clicks that share any one of its ``column`` values."""
    click_values = materialize(df.select("click_id", column).dropna().distinct())
    with_counts = lookup_join_stored(
        click_values, materialize(click_values.groupBy(column).count()), column
    )
    return with_counts.groupBy("click_id").agg(
        F.max("count").alias(f"clicks_of_{column}")
    )
