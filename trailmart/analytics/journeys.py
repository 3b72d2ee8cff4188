"""Path, funnel and session analysis of visitor journeys. Views within a click are ordered by ``VIEW_ORDER``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from trailmart.clickstream import VIEW_ORDER, Clickstream
from trailmart.functions.pages import (
    CART_PATH,
    PAYMENT_PATH,
    is_product_page,
    is_purchase,
)
from trailmart.operators.cooccurrence import count_cooccurrences
from trailmart.operators.grouping import top_n, union_all, with_share
from trailmart.operators.ordered import with_lag_lead
from trailmart.operators.sessions import merge_sessions, session_slot
from trailmart.operators.skew import lookup_join
from trailmart.storage.scratch import materialize

TOP_PATHS = 20


def count_purchases_by_last_product(raw: Clickstream) -> DataFrame:
    """Count purchases by the last product page viewed since the click's previous purchase (null if none)."""
    views = raw.views(where=is_product_page() | is_purchase())
    return (
        with_lag_lead(views, "click_id", VIEW_ORDER, "page_url_path", {"previous": -1})
        .filter(is_purchase())
        .groupBy(when(is_product_page("previous"), col("previous")).alias("page_url"))
        .agg(count("*").alias("purchases"))
    )


def get_top_purchase_paths(raw: Clickstream, limit: int = TOP_PATHS) -> DataFrame:
    """Return the most common three-page sequences immediately preceding a purchase."""
    offsets = {"third_last": -3, "second_last": -2, "last_page": -1}
    paths = (
        with_lag_lead(raw.views(), "click_id", VIEW_ORDER, "page_url_path", offsets)
        .filter(is_purchase())
        .groupBy(*offsets)
        .agg(count("*").alias("purchases"))
    )
    return top_n(paths, "purchases", list(offsets), limit)


def transitions(views: DataFrame) -> DataFrame:
    """Compute page transition counts and probabilities within clicks. A null ``to_page`` marks a click's end."""
    counts = (
        with_lag_lead(views, "click_id", VIEW_ORDER, "page_url_path", {"to_page": 1})
        .groupBy(col("page_url_path").alias("from_page"), "to_page")
        .agg(count("*").alias("transitions"))
    )
    return with_share(materialize(counts), ["from_page"], "transitions", "probability")


def funnel(raw: Clickstream) -> DataFrame:
    """Count clicks per device type reaching each stage in order: product (1), cart (2), payment (3), purchase (4)."""
    return (
        _get_furthest_funnel_stages(raw)
        .join(raw.devices, "click_id", "left")
        .groupBy("device_type")
        .agg(
            array(
                *(expr(f"count_if(furthest >= {stage})") for stage in (1, 2, 3, 4))
            ).alias("reached")
        )
        .selectExpr("*", "posexplode(reached) AS (index, click_count)")
        .selectExpr(
            "device_type",
            "index + 1 AS stage",
            "click_count",
            "try_divide(click_count, get(reached, index - 1)) AS step_rate",
        )
    )


def sessionize_user_views(raw: Clickstream) -> DataFrame:
    """Sessionize each signed-in user's views across clicks and devices, splitting on inactivity gaps."""

    def build_aggregations() -> list[Column]:
        totals = [F.sum(name).alias(name) for name in ("view_count", "purchases")]
        return [F.min("first").alias("first"), F.max("last").alias("last"), *totals]

    view = struct(*VIEW_ORDER)
    partial_sessions = (
        raw.views()
        .withColumns(
            {
                "first": view,
                "last": view,
                "view_count": lit(1),
                "purchases": is_purchase().cast("int"),
            }
        )
        .groupBy("click_id", session_slot())
        .agg(*build_aggregations())
        .join(raw.users, "click_id")
        .groupBy("user_custom_id", "slot")
        .agg(*build_aggregations())
        .selectExpr(
            "*", "first.event_time AS session_start", "last.event_time AS session_end"
        )
    )
    return merge_sessions(
        partial_sessions, "user_custom_id", *build_aggregations()
    ).selectExpr(
        "user_custom_id",
        "session_start",
        "session_end",
        "first.page_url_path AS landing_page",
        "last.page_url_path AS exit_page",
        "view_count",
        "purchases",
    )


def viewed_together(raw: Clickstream) -> DataFrame:
    """Return product page pairs that co-occur in at least two clicks, with their lift over independent viewing."""
    basket_items = materialize(
        raw.pairs("page_url_path", where=is_product_page())
        .filter("click_id IS NOT NULL")
        .selectExpr("click_id AS basket", "page_url_path AS item")
        .distinct()
    )
    return (
        count_cooccurrences(basket_items)
        .withColumn("clicks", basket_items.agg(count_distinct("basket")).scalar())
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "shared AS shared_clicks",
            "double(shared) * clicks / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def _get_furthest_funnel_stages(raw: Clickstream) -> DataFrame:
    """Return the furthest funnel stage for each click with views, without sorting the views.

    To detect a completed funnel, it is enough to compare the first cart view after the click's first product
    page with the last payment view before its last purchase.
    """
    view = struct(*VIEW_ORDER)
    # Keep one row per cart or payment view. Aggregate a click's other views into a single row holding its
    # first product view and last purchase.
    funnel_views = materialize(
        raw.views()
        .groupBy(
            "click_id",
            when(col("page_url_path").isin(CART_PATH, PAYMENT_PATH), view).alias(
                "checkout"
            ),
        )
        .agg(
            F.min(when(is_product_page(), view)).alias("first_product"),
            F.max(when(is_purchase(), view)).alias("last_purchase"),
        )
    )
    bounds = funnel_views.filter("checkout IS NULL").drop("checkout")
    checkouts = funnel_views.filter("checkout IS NOT NULL").select(
        "click_id", "checkout"
    )

    is_cart, is_payment = (
        f"checkout.page_url_path = '{path}'" for path in (CART_PATH, PAYMENT_PATH)
    )
    first_cart = f"min(checkout) FILTER (WHERE {is_cart} AND checkout > first_product)"
    stage_expr = f"""CASE
        WHEN max(checkout) FILTER (WHERE {is_payment} AND checkout < last_purchase) > {first_cart} THEN 4
        WHEN max(checkout) FILTER (WHERE {is_payment}) > {first_cart} THEN 3
        WHEN {first_cart} IS NOT NULL THEN 2
        WHEN count(first_product) > 0 THEN 1
        ELSE 0 END"""
    checkouts_with_bounds = lookup_join(checkouts, bounds, raw.hot_clicks, "left")
    return (
        union_all([bounds, checkouts_with_bounds])
        .groupBy("click_id")
        .agg(expr(f"{stage_expr} AS furthest"))
    )
