"""Approximate metrics from bounded-size sketches, for data volumes where exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    theta_sketch_agg,
    when,
)

from trailmart.analytics.audience import get_source_audiences
from trailmart.clickstream import Clickstream
from trailmart.dashboard.filters import apply_selections
from trailmart.functions.pages import is_purchase
from trailmart.marts.definitions import source_visits
from trailmart.operators.grouping import with_total
from trailmart.operators.ordered import with_row_number
from trailmart.schemas import TableSpec
from trailmart.session import get_shuffle_partitions
from trailmart.storage.scratch import materialize

# 2^14 registers or entries give a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14
HEAVY_HITTER_SHARE = 0.005
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000

USER_SKETCHES = TableSpec(
    "hourly_source_user_sketches",
    {"hour": "timestamp_ntz", "utm_source": "string", "users": "binary"},
    key=("hour", "utm_source"),
)


def build_user_sketches(raw: Clickstream) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of users per hour and source. Each sketch is at most 16 KiB."""
    sketch = hll_sketch_agg(_user_hash(), SKETCH_LOG_SIZE)
    return source_visits(raw).groupBy("hour", "utm_source").agg(sketch.alias("users"))


def estimate_hourly_users(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "hour", "utm_source", hll_sketch_estimate("users").alias("approx_users")
    )


def estimate_users_per_selection(
    sketches: DataFrame, selections: DataFrame
) -> DataFrame:
    """Estimate distinct users for each dashboard selection using only the sketches."""
    estimates = (
        apply_selections(sketches, selections)
        .groupBy("filter_id")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"))
    )
    return (
        selections.select("filter_id")
        .join(estimates, "filter_id", "left")
        .fillna(0, "approx_users")
    )


def estimate_source_overlap(raw: Clickstream) -> DataFrame:
    """Estimate audience union and intersection sizes for each source pair, using one theta sketch per source."""
    sketches = materialize(
        get_source_audiences(raw)
        .dropna()
        .groupBy("utm_source")
        .agg(theta_sketch_agg(_user_hash(), SKETCH_LOG_SIZE).alias("users"))
    )
    numbered = materialize(
        with_row_number(sketches.select("utm_source"), ["utm_source"], "number")
    )

    def get_suffixed_sketches(suffix: str) -> DataFrame:
        renames = {
            "number": suffix,
            "utm_source": f"source_{suffix}",
            "users": f"users_{suffix}",
        }
        return numbered.join(sketches, "utm_source").withColumnsRenamed(renames)

    # Generate each unordered source pair exactly once from the row numbers, avoiding a full cross join.
    pairs = numbered.filter("number > 1").selectExpr(
        "explode(sequence(1L, number - 1)) AS a", "number AS b"
    )
    return (
        pairs.repartition(get_shuffle_partitions(pairs.sparkSession), "a")
        .join(get_suffixed_sketches("a"), "a")
        .join(get_suffixed_sketches("b"), "b")
        .selectExpr(
            "source_a",
            "source_b",
            f"theta_sketch_estimate(theta_union(users_a, users_b, {SKETCH_LOG_SIZE})) AS approx_union",
            "least(theta_sketch_estimate(theta_intersection(users_a, users_b)), approx_union) AS approx_shared",
        )
    )


def find_heavy_hitter_urls(
    raw: Clickstream, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the URLs that account for at least ``min_share`` of all views.

    A Misra-Gries summary yields at most 2 / ``min_share`` candidates with no false negatives. A second scan
    counts each candidate and aggregates the long tail into a single group.
    """
    urls = raw.location.select("page_url").filter("page_url IS NOT NULL")
    candidates = urls.freqItems(["page_url"], min_share / 2).selectExpr(
        "explode(page_url_freqItems) AS candidate"
    )
    counts = (
        urls.join(broadcast(candidates), expr("page_url = candidate"), "left")
        .groupBy("candidate")
        .agg(count("*").alias("approx_views"))
    )
    return (
        with_total(materialize(counts), (), "approx_views", "all_views")
        .filter(f"candidate IS NOT NULL AND approx_views >= all_views * {min_share}")
        .selectExpr("candidate AS page_url", "approx_views")
    )


def estimate_time_to_purchase(raw: Clickstream) -> DataFrame:
    """Estimate quantiles of the seconds from a click's first view to its first purchase, per device type."""
    time_to_purchase = F.min(when(is_purchase(), col("event_time"))) - F.min(
        "event_time"
    )
    seconds = expr("(wait div interval 1 microsecond) / 1e6")
    quantiles = percentile_approx(seconds, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        raw.views()
        .groupBy("click_id")
        .agg(time_to_purchase.alias("wait"))
        .filter("wait IS NOT NULL")
        .join(raw.devices, "click_id", "left")
        .groupBy("device_type")
        .agg(
            count("*").alias("buying_clicks"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def _user_hash() -> Column:
    """Hash non-null user IDs, because sketches ignore the empty string even though it is a valid ID."""
    return expr("if(user_custom_id IS NULL, NULL, xxhash64(user_custom_id))")
