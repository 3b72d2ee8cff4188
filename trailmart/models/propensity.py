"""Purchase propensity model that predicts, at a click's landing page, whether it will convert."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from trailmart.clickstream import VIEW_ORDER, Clickstream
from trailmart.functions.pages import is_purchase
from trailmart.functions.times import utc_literal
from trailmart.operators.grouping import nulls_last_key, union_all
from trailmart.storage.scratch import materialize
from trailmart.storage.versions import Versions

_LANDING_COLUMNS = ("utm_source", "utm_medium", "referer_medium")
FEATURES = (*_LANDING_COLUMNS, "section", "device_type")

# Feature hashing keeps the model size fixed and handles values not seen in training.
NUM_HASH_FEATURES = 1 << 14
L2_PENALTY = 5.0
MAX_ITERATIONS = 25


def build_landing_features(raw: Clickstream) -> DataFrame:
    """Return the features, start time (``started``) and first purchase time (``bought_at``) of each click with views.

    The features come from its first view and its device rows only.
    """
    return (
        raw.pairs("page_url_path", *_LANDING_COLUMNS)
        .dropna(subset=["click_id", *VIEW_ORDER])
        .groupBy("click_id")
        .agg(
            F.min(
                struct(*VIEW_ORDER, nulls_last_key(_LANDING_COLUMNS).alias("tags"))
            ).alias("landing"),
            F.min(when(is_purchase(), col("event_time"))).alias("bought_at"),
        )
        .join(raw.devices, "click_id", "left")
        .selectExpr(
            "click_id",
            "landing.event_time AS started",
            "bought_at",
            *(
                f"lower(trim(landing.tags.{column})) AS {column}"
                for column in _LANDING_COLUMNS
            ),
            "regexp_extract(landing.page_url_path, '^/?[^/_]*', 0) AS section",
            "lower(trim(device_type)) AS device_type",
        )
    )


def train(features: DataFrame, until: datetime) -> PipelineModel:
    """Fit a logistic regression using only the clicks and purchases before ``until``."""
    cutoff = utc_literal(until)
    label = when(col("bought_at") < cutoff, 1.0).otherwise(0.0).alias("label")
    # Aggregate identical examples into one weighted row, so training cost does not grow with traffic.
    examples = (
        features.filter(col("started") < cutoff)
        .groupBy(*FEATURES, label)
        .agg(count("*").alias("weight"))
    )
    # A pseudocount of 0.5 per class (Jeffreys' prior) keeps the odds finite when there is little training data.
    prior = features.sparkSession.sql(
        "VALUES (0d, 0.5d), (1d, 0.5d) AS prior(label, weight)"
    )
    training_data = materialize(union_all([examples, prior]))
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=L2_PENALTY / training_data.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return Pipeline(stages=[hasher, classifier]).fit(training_data)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select(
        "click_id",
        isnotnull("bought_at").alias("bought"),
        vector_to_array("probability")[1].alias("probability"),
    )


def train_and_score(
    raw: Clickstream, model_versions: Versions, split_time: datetime
) -> DataFrame:
    """Train on the data before ``split_time``, save the model, and score the later clicks with the saved model."""
    features = materialize(build_landing_features(raw))
    with model_versions.commit(full=True) as version:
        train(features, split_time).save(version.path)
    return score(
        PipelineModel.load(version.path),
        features.filter(col("started") >= utc_literal(split_time)),
    )
