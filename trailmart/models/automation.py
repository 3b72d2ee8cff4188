"""Rule-based detection of automated traffic, such as monitors and crawlers.

No training labels are needed: each automation signal has a fixed weight. Signals combine as independent
probabilities (noisy-OR): a click scores 1 minus the product of (1 - weight * strength) over all signals.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from trailmart.clickstream import Clickstream
from trailmart.functions.times import floor_time
from trailmart.marts.definitions import EVENTS
from trailmart.operators.grouping import union_all
from trailmart.operators.skew import lookup_join
from trailmart.schemas import BROWSER
from trailmart.storage.scratch import materialize

AUTOMATION_THRESHOLD = 0.5

# Matches the keywords that bots identify themselves with, and the contact URL that well-behaved ones include.
BOT_USER_AGENT_PATTERN = r"(?i)bot[/;)]|\bbot\b|crawl|spider|scrap|monitor|headless|curl/|wget/|python-|\+https?://"


def _linear_ramp_sql(column: str, human_threshold: int, bot_threshold: int) -> str:
    """Return a SQL expression that rises linearly from 0 at ``human_threshold`` to 1 at ``bot_threshold``, clamped."""
    return f"least(greatest(({column} - {human_threshold}) / {bot_threshold - human_threshold}, 0), 1)"


# Each signal's weight, and a SQL expression for its strength from 0 to 1.
AUTOMATION_SIGNALS = {
    "declared_agent": (0.9, "agent_share"),
    "never_sleeps": (0.9, _linear_ramp_sql("active_hours", 6, 20)),
    "rapid_fire": (0.8, _linear_ramp_sql("busiest_minute", 20, 60)),
    "sweeps_pages": (0.7, _linear_ramp_sql("pages", 60, 200)),
    "no_device_or_place": (0.2, "int(NOT has_device AND NOT has_geo)"),
}


def compute_click_metrics(raw: Clickstream) -> DataFrame:
    """Compute activity metrics for each click with browser rows. Duplicate deliveries do not inflate event counts."""
    hourly_activity = (
        raw.events.groupBy(
            "click_id", floor_time("event_time", 1).alias("minute"), "hour"
        )
        .agg(
            count_distinct("event_id").alias("events"),
            count("*").alias("rows"),
            count_if(col("browser_user_agent").rlike(BOT_USER_AGENT_PATTERN)).alias(
                "declared"
            ),
        )
        .groupBy("click_id", "hour")
        .agg(
            expr("max(if(minute IS NULL, 0, events)) AS busiest_minute"),
            *(F.sum(column).alias(column) for column in ("events", "rows", "declared")),
        )
    )
    metric_inputs = union_all(
        [
            hourly_activity,
            raw.pairs("page_url_path").select("click_id", "page_url_path").distinct(),
            raw.device.selectExpr("click_id", "true AS device"),
            raw.geo.selectExpr("click_id", "true AS geo"),
        ]
    )
    return (
        metric_inputs.filter("click_id IS NOT NULL")
        .groupBy("click_id")
        .agg(
            expr("sum(events) AS events"),
            expr("count(hour) AS active_hours"),
            expr("max(busiest_minute) AS busiest_minute"),
            expr("count(page_url_path) AS pages"),
            expr("sum(declared) / sum(rows) AS agent_share"),
            expr("count(device) > 0 AS has_device"),
            expr("count(geo) > 0 AS has_geo"),
        )
        .filter("events IS NOT NULL")
    )


def score_clicks(raw: Clickstream) -> DataFrame:
    """Extend ``compute_click_metrics`` with a 0-1 ``score``, the triggered signals (``signs``) and ``is_automated``."""
    human_probability_sql = " * ".join(
        f"(1 - {weight}d * {strength})"
        for weight, strength in AUTOMATION_SIGNALS.values()
    )
    signals_sql = ", ".join(
        f"if({strength} > 0, '{name}', NULL)"
        for name, (_, strength) in AUTOMATION_SIGNALS.items()
    )
    return compute_click_metrics(raw).selectExpr(
        "*",
        f"1 - {human_probability_sql} AS score",
        f"concat_ws(',', {signals_sql}) AS signs",
        f"score >= {AUTOMATION_THRESHOLD} AS is_automated",
    )


def exclude_automated_clicks(raw: Clickstream) -> Clickstream:
    """Return the clickstream without the events of automated clicks, for use in any mart or analysis."""
    automated_clicks = materialize(
        score_clicks(raw).filter("is_automated").select("click_id", "is_automated")
    )
    human_events = (
        lookup_join(raw.browser, automated_clicks, raw.hot_clicks, "left")
        .filter("is_automated IS NULL")
        .drop("is_automated")
    )
    return raw.replacing({BROWSER: human_events})


HUMAN_EVENTS = replace(
    EVENTS,
    name="human_events_mart",
    build=lambda raw: EVENTS.build(exclude_automated_clicks(raw)),
)
