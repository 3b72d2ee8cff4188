"""URL filtering with allow and block rules that propagate to aliases.

Redirects and canonical links form edges between equivalent URLs. Each connected component is an alias class,
and a block on one member propagates to the others. An explicit allow always takes precedence.
Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, explode, expr, lit, size, split

from trailmart.llm.urls import (
    extract_aliases,
    extract_host,
    normalize_url,
    extract_path,
)
from trailmart.operators.components import connected_components
from trailmart.operators.skew import lookup_join_stored
from trailmart.schemas import TableSpec
from trailmart.storage.scratch import materialize

RULES = TableSpec(
    "url_rules", {"host": "string", "path": "string", "verdict": "string"}
)
REDIRECTS = TableSpec("redirects", {"url": "string", "target": "string"})


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Mark each page (``page_id``, ``url``, ``html``) as allowed or blocked, based on ``RULES`` and its aliases.

    A rule matches its host and all subdomains by path prefix. The longest matching rule applies, and allow wins
    ties. A page with no matching rule is blocked if a rule blocks one of its aliases and no rule allows any of
    them; otherwise it is allowed. Aliases come from canonical links, meta refresh redirects, HTTP ``REDIRECTS``
    and URLs that are equal under ``normalize_url``. They need not have been crawled themselves.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the directly matched ``rule`` (host and path)
    or null, ``verdict``, the ``alias_rule`` inherited when there is no direct match, and ``alias_class``.

    A URL that is null or lacks ``://`` is allowed, with an empty host and path and no alias class. Null or empty
    HTML yields no aliases, and long HTML is scanned in full. Duplicate rows are preserved, and ids may be null.
    Rules without a host or a recognized verdict are ignored, and a null rule path is treated as empty. Other
    columns are ignored. Empty ``pages`` gives empty output, and empty ``rules`` allows everything.
    """
    pages = materialize(
        pages.select(
            "page_id", "url", extract_aliases(col("url"), col("html")).alias("targets")
        )
    )
    edges = pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))

    url = coalesce("url", lit(""))
    urls = (
        pages.select("url")
        .union(edges.selectExpr("explode(array(url, target))"))
        .select(url.alias("url"))
    )
    url_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "node": normalize_url(url),
    }
    urls = materialize(urls.distinct().withColumns(url_columns))

    normalized_edges = edges.select(
        normalize_url(col("url")).alias("a"), normalize_url(col("target")).alias("b")
    )
    components = connected_components(materialize(normalized_edges).filter("a != b"))
    with_rules = lookup_join_stored(
        urls, materialize(_match_rules(urls, rules)), "url", "left"
    )
    with_classes = lookup_join_stored(with_rules, components, "node", "left")
    with_classes = materialize(
        with_classes.withColumn("alias_class", coalesce("component", "node"))
    )

    # 'allow' sorts before 'block', so min gives it precedence.
    winning_rule = expr("min(struct(own_verdict AS verdict, rule)) AS shared")
    class_verdicts = materialize(
        with_classes.filter("rule IS NOT NULL").groupBy("alias_class").agg(winning_rule)
    )
    url_verdicts = lookup_join_stored(
        with_classes, class_verdicts, "alias_class", "left"
    ).selectExpr(
        "url",
        "host",
        "path",
        "rule",
        "coalesce(own_verdict, shared.verdict, 'allow') AS verdict",
        "if(rule IS NULL, shared.rule, NULL) AS alias_rule",
        "alias_class",
    )
    return lookup_join_stored(
        pages.select("page_id", url.alias("url")), materialize(url_verdicts), "url"
    ).drop("url")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``own_verdict`` for each ``url`` with a match.

    Uses two equi-joins: the first looks up rule path lengths by host suffix, and the second looks up rules by the
    path prefixes of those lengths. This avoids a Cartesian product of rules and pages that share a host.
    """
    rules = materialize(
        rules.filter("host != '' AND verdict IN ('allow', 'block')")
        .groupBy(
            extract_host(concat(lit("://"), "host")).alias("suffix"),
            expr("coalesce(path, '') AS beginning"),
        )
        .agg(F.min("verdict").alias("own_verdict"))
    )
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    prefix_lengths = materialize(
        rules.selectExpr("suffix", "length(beginning) AS length").distinct()
    )
    candidates = (
        lookup_join_stored(
            urls.selectExpr("url", "path", f"explode({suffixes}) AS suffix"),
            prefix_lengths,
            "suffix",
        )
        .filter("length <= length(path)")
        .selectExpr("url", "struct(suffix, left(path, length) AS beginning) AS place")
    )
    matches = lookup_join_stored(
        candidates,
        rules.selectExpr("struct(suffix, beginning) AS place", "own_verdict"),
        "place",
    )
    longest_rule = expr(
        "min(struct(-length(rule) AS shortness, own_verdict, rule)) AS best"
    )
    best_matches = (
        matches.withColumn("rule", concat("place.suffix", "place.beginning"))
        .groupBy("url")
        .agg(longest_rule)
    )
    return best_matches.select("url", "best.rule", "best.own_verdict")
