"""Attribution of purchases to traffic sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from trailmart.clickstream import Clickstream
from trailmart.functions.pages import is_purchase
from trailmart.operators.flow import solve_pairwise_flow
from trailmart.operators.grouping import union_all, with_share
from trailmart.operators.ordered import with_lag_lead, with_running_sums
from trailmart.operators.skew import lookup_join
from trailmart.storage.scratch import materialize

LOOKBACK_HOURS = 168
DIRECT_SOURCE = "(direct)"

# On timestamp ties, a lookback window's start sorts first and its end last, so both bounds are inclusive.
_OPENS, _TOUCH, _CLOSES = 0, 1, 2

# A running sum over each user's touches adds and later subtracts shares; decimals cancel exactly.
_SHARE_TYPE = "decimal(28, 18)"

# Markov chain states. Sources are prefixed so they cannot collide with the start or conversion state.
_START = "start"
_CONVERSION = "conversion"
_SOURCE = "source:"


def attribute_purchases(
    raw: Clickstream, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per source within the lookback window.

    A touch is a source's first appearance in a click. Purchases with no touch are attributed to the null source.

    To avoid joining touches to purchases, each user's touches are numbered so that a lookback window becomes
    an index range. A running sum over the range boundaries then gives the credit for each touch.
    """
    touches, purchases = _get_touches_and_purchases(raw)
    lookback_bounds = purchases.selectExpr(
        "user_custom_id",
        "event_id",
        f"stack(2, time - interval {lookback_hours} hours, {_OPENS}, time, {_CLOSES}) AS (time, kind)",
    )
    timeline = union_all([touches.withColumn("kind", lit(_TOUCH)), lookback_bounds])
    order_by = ["time", "kind", "click_id", "utm_source"]
    numbered = materialize(
        with_running_sums(
            timeline,
            "user_custom_id",
            order_by,
            {"number": expr(f"int(kind = {_TOUCH})")},
        )
    )
    ranges = (
        numbered.filter(f"kind != {_TOUCH}")
        .groupBy("user_custom_id", "event_id")
        .agg(expr("min(number) + 1 AS first"), expr("max(number) AS last"))
    )
    unattributed = ranges.filter("first > last").selectExpr(
        "1L AS opened", "1L AS closed", "1d AS credit"
    )
    attributed = _allocate_touch_credit(
        ranges.filter("first <= last"), numbered.filter(f"kind = {_TOUCH}")
    )
    return (
        union_all([attributed, unattributed])
        .groupBy("utm_source")
        .agg(
            F.sum("opened").alias("first_touch"),
            F.sum("closed").alias("last_touch"),
            F.sum("credit").alias("linear_credit"),
        )
    )


def compute_removal_effects(raw: Clickstream) -> DataFrame:
    """Compute each source's removal effect: the fraction of conversions lost if reaching it ended the journey.

    Journeys form a first-order Markov chain over sources. The loss from removing a source is the probability
    of reaching it times the probability of converting from it. The former is the expected number of visits to
    the source from the start state divided by the expected number from the source itself, so only three values
    per source are needed from the full chain's solution.
    """
    transitions = materialize(
        with_share(materialize(_count_transitions(raw)), ["state"], "count", "weight")
    )
    edges = transitions.filter("next IS NOT NULL").selectExpr(
        "next AS source", "state AS target", "weight"
    )
    pairs_expr = f"stack(3, source, source, source, '{_START}', '{_CONVERSION}', source) AS (system, node)"
    visits = materialize(
        solve_pairwise_flow(edges, edges.selectExpr(pairs_expr).distinct())
    )

    conversion_probs = visits.filter(f"system = '{_CONVERSION}'")
    reach_probs = (
        visits.filter(f"system != '{_CONVERSION}'")
        .groupBy(col("system").alias("state"))
        .agg(
            expr(
                f"sum(if(node = '{_START}', value, 0)) / sum(if(node = system, value, 0)) AS reached"
            )
        )
    )
    effects = (
        reach_probs.join(
            conversion_probs.selectExpr("node AS state", "value AS converts"),
            "state",
            "left",
        )
        .withColumn(
            "overall",
            conversion_probs.filter(f"node = '{_START}'").agg(F.sum("value")).scalar(),
        )
        .selectExpr(
            f"substring(state, {len(_SOURCE) + 1}) AS source",
            "try_divide(reached * coalesce(converts, 0), overall) AS removal_effect",
        )
    )
    return with_share(effects, (), "removal_effect", "credit_share")


def _get_timestamped_events(raw: Clickstream) -> DataFrame:
    return raw.pairs("utm_source", is_purchase().alias("bought")).dropna(
        subset=["click_id", "event_time"]
    )


def _get_touches_and_purchases(raw: Clickstream) -> tuple[DataFrame, DataFrame]:
    """Return the touches and purchases of signed-in users, each deduplicated to its earliest ``time``."""
    events = (
        _get_timestamped_events(raw)
        .groupBy(
            "click_id", "utm_source", expr("if(bought, event_id, NULL) AS event_id")
        )
        .agg(F.min("event_time").alias("time"))
    )
    events = materialize(lookup_join(events, raw.users, raw.hot_clicks))
    earliest_time = F.min("time").alias("time")
    return (
        events.filter("utm_source IS NOT NULL")
        .groupBy("user_custom_id", "click_id", "utm_source")
        .agg(earliest_time),
        events.filter("event_id IS NOT NULL")
        .groupBy("user_custom_id", "event_id")
        .agg(earliest_time),
    )


def _allocate_touch_credit(ranges: DataFrame, touches: DataFrame) -> DataFrame:
    """Return first-touch and last-touch counts and total linear credit for each touch covered by a range."""
    share_expr = f"cast(1 / (last - first + 1) AS {_SHARE_TYPE})"
    boundaries = ranges.selectExpr(
        "user_custom_id",
        f"{share_expr} AS share",
        "stack(2, first, true, last, false) AS (number, opens)",
    )
    per_touch = (
        union_all(
            [touches.select("user_custom_id", "number", "utm_source"), boundaries]
        )
        .groupBy("user_custom_id", "number")
        .agg(
            F.max("utm_source").alias("utm_source"),
            expr("count_if(opens) AS opened"),
            expr("count_if(NOT opens) AS closed"),
            expr(f"cast(sum(if(opens, share, 0)) AS {_SHARE_TYPE}) AS share_opened"),
            expr(
                f"cast(sum(if(NOT opens, share, 0)) AS {_SHARE_TYPE}) AS share_closed"
            ),
        )
    )
    deltas = {
        "ranges_open": expr("opened - closed"),
        "share_open": expr("share_opened - share_closed"),
    }
    return (
        with_running_sums(per_touch, "user_custom_id", ["number"], deltas)
        .filter("ranges_open + closed > 0")
        .selectExpr(
            "utm_source",
            "opened",
            "closed",
            "double(share_open) + double(share_closed) AS credit",
        )
    )


def _count_transitions(raw: Clickstream) -> DataFrame:
    """Count transitions from ``state`` to ``next``. A null ``next`` means the journey ended without a purchase."""
    clicks = materialize(
        _get_timestamped_events(raw)
        .groupBy("click_id")
        .agg(
            expr(
                f"'{_SOURCE}' || coalesce(min(utm_source), '{DIRECT_SOURCE}') AS state"
            ),
            F.min("event_time").alias("time"),
            expr("count_if(bought) > 0 AS bought"),
        )
        .join(raw.users, "click_id")
        .selectExpr(
            "user_custom_id", "struct(time, click_id) AS turn", "state", "bought"
        )
    )
    conversions = (
        clicks.filter("bought")
        .groupBy("user_custom_id")
        .agg(F.min("turn").alias("converted"))
    )
    journeys = lookup_join(clicks, conversions, raw.hot_users, "left").filter(
        "converted IS NULL OR turn <= converted"
    )
    return (
        with_lag_lead(
            journeys.drop("converted"),
            "user_custom_id",
            ["turn"],
            "state",
            {"previous": -1, "next": 1},
        )
        .selectExpr(f"""stack(2, if(previous IS NULL, '{_START}', NULL), state,
                         state, if(bought, '{_CONVERSION}', next)) AS (state, next)""")
        .filter("state IS NOT NULL")
        .groupBy("state", "next")
        .count()
    )
