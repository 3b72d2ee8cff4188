"""Graph analytics over paths of arbitrary length in the login-cookie and page graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from trailmart.analytics.journeys import transitions
from trailmart.clickstream import VIEW_ORDER, Clickstream
from trailmart.functions.pages import is_purchase, strip_query_and_fragment
from trailmart.operators.components import connected_components
from trailmart.operators.flow import solve_flow
from trailmart.operators.grouping import with_share
from trailmart.operators.skew import find_hot_keys, lookup_join
from trailmart.storage.scratch import materialize

DAMPING = 0.85


def resolve_identities(raw: Clickstream) -> DataFrame:
    """Group logins and cookies linked by device rows into connected components, keyed by minimum identifier."""
    edges = (
        raw.device.selectExpr(
            "'user:' || user_custom_id AS login",
            "'device:' || user_domain_id AS cookie",
        )
        .selectExpr("coalesce(login, cookie) AS a", "coalesce(cookie, login) AS b")
        .filter("a IS NOT NULL")
    )
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    identities = lookup_join(members, groups, find_hot_keys(members, "component"))
    return identities.selectExpr("node AS identifier", "group_id", "group_size")


def compute_page_rank(raw: Clickstream, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over referrer-to-page links, weighted by how often each link was followed.

    Dangling nodes (pages without outgoing links) distribute their score uniformly, like the random jump. Their
    contribution can therefore be omitted: it only scales the solution, which is normalized to sum to 1.
    """
    links = materialize(
        raw.location.dropna(subset=["referer_url", "page_url"])
        .groupBy(
            strip_query_and_fragment("referer_url").alias("source"),
            strip_query_and_fragment("page_url").alias("target"),
        )
        .count()
    )
    pages = (
        links.selectExpr("stack(2, source, 0L, target, count) AS (node, count)")
        .groupBy("node")
        .agg(F.sum("count").alias("in_links"))
    )
    edges = with_share(links, ["source"], "count", "share").withColumn(
        "weight", col("share") * damping
    )
    scores = solve_flow(edges, pages.selectExpr("0 AS system", "node", "1 AS value"))
    return (
        with_share(scores, (), "value", "score")
        .join(pages, "node")
        .selectExpr("node AS url", "score", "in_links")
    )


def compute_purchase_probabilities(raw: Clickstream) -> DataFrame:
    """Compute each page's probability of an eventual purchase from transitions up to each click's first purchase."""
    sort_key = struct(*VIEW_ORDER)
    first_purchases = (
        raw.views(where=is_purchase())
        .groupBy("click_id")
        .agg(F.min(sort_key).alias("first_purchase"))
    )
    truncated_views = (
        lookup_join(raw.views(), first_purchases, raw.hot_clicks, "left")
        .filter(isnull("first_purchase") | (sort_key <= col("first_purchase")))
        .drop("first_purchase")
    )
    page_transitions = transitions(truncated_views)
    pages = page_transitions.groupBy(col("from_page").alias("node")).agg(
        F.sum("transitions").alias("view_count")
    )
    # Reverse the edges so probabilities propagate back from the next page. Purchases are terminal after truncation.
    edges = page_transitions.dropna().selectExpr(
        "to_page AS source", "from_page AS target", "probability AS weight"
    )
    probabilities = solve_flow(
        edges,
        pages.filter(is_purchase("node")).selectExpr(
            "0 AS system", "node", "1 AS value"
        ),
    )
    return pages.join(probabilities, "node", "left").selectExpr(
        "node AS page", "view_count", "least(greatest(value, 0d), 1d) AS probability"
    )
