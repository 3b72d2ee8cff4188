"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass every node merges into whichever of itself and its neighbours comes first in a pseudo-random
order. The graph shrinks by a constant factor on average, so even a long chain takes a logarithmic number of
passes, and it never grows. Each order is used for two passes, which is enough to collapse a star of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trailmart.operators.skew import lookup_join_stored
from trailmart.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, identified by a representative node.

    A self-loop represents an isolated node. High-degree nodes and giant components are distributed across
    tasks. The result is materialized.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b").distinct())
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_find_merge_targets(edges, seed=len(mappings) // 2))
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        joined = lookup_join_stored(mapping, final_labels, "component", "left")
        components = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key_sql(endpoint: str) -> str:
        return (
            f"named_struct('order', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        )

    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({sort_key_sql('a')}, {sort_key_sql('b')}) AS first",
        )
        .groupBy("node")
        .agg(expr("min(first).node AS component"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join_stored(
            edges,
            merge_targets.selectExpr(
                f"node AS {endpoint}", f"component AS new_{endpoint}"
            ),
            endpoint,
        )
    sorted_endpoints = ("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
    return edges.filter("new_a != new_b").selectExpr(*sorted_endpoints).distinct()
