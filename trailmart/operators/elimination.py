"""Exact elimination of low-degree nodes from a flow problem, and back substitution to recover their values.

This is Gaussian elimination in minimum-degree style. Each round eliminates an independent set of nodes and
connects each node's predecessors to its successors. A chain or cycle loses a third of its nodes per round,
so it takes a logarithmic number of rounds where an iterative solver would need one step per edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from trailmart.operators.grouping import union_all
from trailmart.operators.skew import lookup_join_stored
from trailmart.storage.scratch import materialize

# A node is eliminated only if its degree and net fill-in (edges added minus edges removed) are within these limits.
MAX_DEGREE = 32
MAX_FILL_IN = 6


@dataclass(frozen=True)
class EliminationRound:
    """The nodes eliminated in one round, materialized as one row per ``node``.

    ``ins`` and ``outs`` hold the incoming and outgoing edges as (``other``, ``weight``).
    ``gain`` is the factor by which the node's self-loop multiplies its inflow.
    """

    nodes: DataFrame

    @property
    def bypasses(self) -> DataFrame:
        """The two-hop paths from ``source`` to ``target`` via an eliminated ``node``, with both edge weights."""
        return (
            self.nodes.selectExpr(
                "node", "gain", "outs", "inline(ins) AS (source, inward)"
            )
            .selectExpr(
                "node", "gain", "source", "inward", "inline(outs) AS (target, onward)"
            )
            .withColumn("weight", expr("inward * gain * onward"))
        )

    def pass_on(self, inflow: DataFrame) -> DataFrame:
        """Propagate the inflow (``system``, ``node``, ``value``) to the remaining nodes."""
        out_edges_expr = "coalesce(outs, array(struct(node AS other, 1d AS weight)))"
        propagated = lookup_join_stored(inflow, self.nodes, "node", "left").selectExpr(
            "*", f"inline({out_edges_expr})"
        )
        total = expr("sum(value * coalesce(gain, 1) * weight) AS value")
        return materialize(
            propagated.groupBy("system", col("other").alias("node")).agg(total)
        )

    def substitute(self, inflow: DataFrame, values: DataFrame) -> DataFrame:
        """Back-substitute to add the eliminated nodes to the solved ``values``, given the inflow before this round."""
        in_edges = self.nodes.selectExpr("node", "gain", "inline(ins)")
        upstream = lookup_join_stored(
            in_edges, values.withColumnRenamed("node", "other"), "other"
        )
        direct = lookup_join_stored(
            inflow, self.nodes.selectExpr("node", "gain", "1d AS weight"), "node"
        )
        solved = (
            union_all([upstream, direct])
            .groupBy("system", "node")
            .agg(expr("sum(gain * weight * value) AS value"))
        )
        return materialize(values.unionByName(solved).hint("rebalance"))

    def substitute_returns(self, return_flows: DataFrame) -> DataFrame:
        """Extend ``return_flows`` to this round's edges and nodes (Takahashi, Fagan and Chen 1973).

        An edge's ``value`` is the flow at its ``source`` per unit of inflow at its ``target``, and every node has
        an implicit self-loop. An eliminated node's values are derived from those of the edges that bypass it.
        """
        bypass_flows = lookup_join_stored(
            self.bypasses.withColumn("link", _edge_struct()),
            return_flows.select(_edge_struct(), "value"),
            "link",
        )
        terms = bypass_flows.selectExpr(
            """stack(3, node, target, gain * inward * value,
                        source, node, gain * onward * value,
                        node, node, gain * weight * value) AS (source, target, value)"""
        )
        self_loops = self.nodes.selectExpr(
            "node AS source", "node AS target", "gain AS value"
        )
        solved = (
            terms.union(self_loops)
            .groupBy("source", "target")
            .agg(F.sum("value").alias("value"))
        )
        return materialize(return_flows.unionByName(solved).hint("rebalance"))


def eliminate_nodes(edges: DataFrame) -> tuple[list[EliminationRound], DataFrame]:
    """Eliminate all low-degree nodes, returning the rounds and the materialized edges of the remaining graph."""
    rounds: list[EliminationRound] = []
    while True:
        edges = materialize(
            edges.groupBy("source", "target").agg(expr("sum(double(weight)) AS weight"))
        )
        candidates = materialize(_find_low_degree_nodes(edges, seed=len(rounds)))
        if candidates.isEmpty():
            return rounds, edges
        rounds.append(
            EliminationRound(materialize(_select_independent_set(edges, candidates)))
        )
        for endpoint in ("source", "target"):
            eliminated = rounds[-1].nodes.selectExpr(f"node AS {endpoint}", "gain")
            edges = (
                lookup_join_stored(edges, eliminated, endpoint, "left")
                .filter("gain IS NULL")
                .drop("gain")
            )
        edges = union_all(
            df.select("source", "target", "weight")
            for df in (edges, rounds[-1].bypasses)
        )


def _find_low_degree_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return the nodes within the degree and fill-in limits, each with a pseudo-random priority in ``turn``."""
    degree_expr = "int(source != target)"
    return (
        edges.selectExpr(
            f"stack(2, source, 0, {degree_expr}, target, {degree_expr}, 0) AS (node, ins, outs)"
        )
        .groupBy("node")
        .agg(expr("double(sum(ins)) AS ins"), expr("double(sum(outs)) AS outs"))
        .filter(
            f"ins * outs <= ins + outs + {MAX_FILL_IN} AND ins + outs <= {MAX_DEGREE}"
        )
        .selectExpr("node", f"struct(xxhash64({seed}, node) AS lot, node) AS turn")
    )


def _select_independent_set(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup_join_stored(
            edges,
            candidates.selectExpr(f"node AS {endpoint}", f"turn AS {endpoint}_turn"),
            endpoint,
            "left",
        )
    endpoints_expr = """stack(2, source, source_turn, target, target_turn, false,
                       target, target_turn, source, source_turn, true) AS (node, turn, other, other_turn, inward)"""
    adjacency_template = (
        "collect_list(struct(other, weight)) FILTER (WHERE other != node AND {})"
    )
    return (
        edges.selectExpr("weight", endpoints_expr)
        .filter("turn IS NOT NULL")
        .groupBy("node")
        .agg(
            expr("1 / (1 - max(if(other = node, weight, 0))) AS gain"),
            expr(f"{adjacency_template.format('inward')} AS ins"),
            expr(f"{adjacency_template.format('NOT inward')} AS outs"),
            expr("count_if(other_turn < turn) AS ahead"),
        )
        .filter("ahead = 0")
        .drop("ahead")
    )


def _edge_struct() -> Column:
    return struct("source", "target").alias("link")
