"""Product recommendations by implicit-feedback matrix factorisation (Hu, Koren and Volinsky, ICDM 2008).

The model is trained on every user's full history, at a cost linear in the number of views, and every product is
scored for every user.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from trailmart.clickstream import Clickstream
from trailmart.functions.pages import is_product_page
from trailmart.functions.times import utc_literal
from trailmart.operators.grouping import top_n_per_group, union_all
from trailmart.operators.ordered import with_row_number
from trailmart.operators.skew import lookup_join_stored
from trailmart.schemas import TableSpec
from trailmart.storage.scratch import materialize

NUM_RECOMMENDATIONS = 5
NUM_FACTORS = 10
CONFIDENCE_PER_CLICK = 5.0
L2_PENALTY = 1.0
MAX_ITERATIONS = 8
HISTORY_ROWS_PER_BLOCK = 2_000_000

_RECOMMENDATIONS_SPEC = TableSpec(
    "suggested", {"user_custom_id": "string", "rank": "int", "page_url": "string"}
)


def count_product_interactions(raw: Clickstream, until: datetime) -> DataFrame:
    """Count the distinct ``clicks`` in which each user viewed each product before ``until``."""
    return (
        raw.views(where=is_product_page())
        .filter(col("event_time") < utc_literal(until))
        .selectExpr("click_id", "page_url_path AS page_url")
        .distinct()
        .join(raw.users, "click_id")
        .groupBy("user_custom_id", "page_url")
        .agg(count("*").alias("clicks"))
    )


def recommend_products(
    raw: Clickstream, until: datetime, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the ``top_n`` products that each user had not viewed before ``until``; fewer only if no more remain."""
    interactions = materialize(count_product_interactions(raw, until))
    num_rows = interactions.count()
    if not num_rows:
        return _RECOMMENDATIONS_SPEC.empty(interactions.sparkSession)
    users = _build_id_index(interactions, "user_custom_id", "user")
    products = _build_id_index(interactions, "page_url", "item")
    ratings = lookup_join_stored(
        lookup_join_stored(interactions, users, "user_custom_id"), products, "page_url"
    )
    ratings = materialize(ratings.select("user", "item", "clicks"))

    als = ALS(
        rank=NUM_FACTORS,
        maxIter=MAX_ITERATIONS,
        regParam=L2_PENALTY,
        alpha=CONFIDENCE_PER_CLICK,
        seed=0,
    )
    als.setImplicitPrefs(True).setRatingCol("clicks").setNumBlocks(
        1 + num_rows // HISTORY_ROWS_PER_BLOCK
    )
    model = als.fit(ratings)

    # A user who viewed k products needs k + top_n candidates to get top_n unseen ones. Bucket users by that depth.
    bucketed_users = users.withColumn(
        "depth", expr(f"int(pow(16, ceil(log(16, count + {top_n}))))")
    )
    depths = [row.depth for row in bucketed_users.select("depth").distinct().collect()]
    candidates = union_all(
        model.recommendForUserSubset(bucketed_users.filter(f"depth = {depth}"), depth)
        for depth in depths
    )
    unseen = candidates.selectExpr("`user`", "inline(recommendations)").join(
        ratings, ["user", "item"], "left_anti"
    )
    top_items = materialize(
        top_n_per_group(unseen, ["user"], "rating", ["item"], top_n)
    )
    return (
        lookup_join_stored(top_items, products, "item")
        .join(users, "user")
        .select(*_RECOMMENDATIONS_SPEC.columns)
    )


def _build_id_index(interactions: DataFrame, column: str, id_column: str) -> DataFrame:
    """Return each distinct value of ``column`` with its row ``count`` and an integer ID for ALS."""
    indexed = with_row_number(interactions.groupBy(column).count(), [column], id_column)
    return materialize(indexed.withColumn(id_column, col(id_column).cast("int")))
