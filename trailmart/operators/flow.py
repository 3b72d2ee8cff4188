"""Solver for steady-state flow through a weighted graph: the linear system x = b + Ax.

PageRank and Markov chain absorption probabilities both have this form. The same method is used at every scale.
Chains, cycles and other low-degree nodes are first eliminated exactly. On the remaining core, fixed-point iteration
x <- b + Ax converges, but takes hundreds of shuffles where flow leaks slowly. So every few iterations, the solver
takes the linear combination that minimises the residual (restarted GMRES, Saad and Schultz 1986). Only the inner
products of the Krylov vectors are collected to the driver; the graph and vectors stay distributed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from trailmart.operators.elimination import eliminate_nodes
from trailmart.operators.grouping import union_all
from trailmart.operators.skew import HotKeys, find_hot_keys, lookup_join
from trailmart.storage.scratch import materialize, materialize_with_cleanup

STEPS_PER_CYCLE = 12
MAX_CYCLES = 300
TOLERANCE = 1e-13

SYSTEMS_PER_BLOCK = 128

# Inner products square the condition number, so one cycle can reliably gain at most about seven digits of accuracy.
_BEST_GAIN = 1e-7
# Floating-point precision limits the achievable residual when the solution is much larger than its inflow.
_ROUNDING = np.finfo(float).eps


def solve_flow(edges: DataFrame, inflow: DataFrame) -> DataFrame:
    """Solve ``value[target] = inflow[target] + sum(weight * value[source])`` over ``edges``.

    ``inflow`` has columns ``system``, ``node`` and ``value``; each system is solved independently over the same
    edges. Flow must be able to leak from every cycle. The result has the columns of ``inflow`` and omits
    unreachable nodes, whose value is exactly zero.
    """
    rounds, core_edges = eliminate_nodes(edges)
    inflows = [
        materialize(inflow.selectExpr("system", "node", "double(value) AS value"))
    ]
    for elimination_round in rounds:
        inflows.append(elimination_round.pass_on(inflows[-1]))
    values = _solve_iteratively(core_edges, inflows.pop())
    for elimination_round in reversed(rounds):
        values = elimination_round.substitute(inflows.pop(), values)
    return values


def solve_pairwise_flow(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each of the distinct ``pairs``, compute the ``value`` at ``node`` given unit inflow at ``system``.

    Pairs may cover every node. They are added as zero-weight edges, so eliminated nodes need no system of their
    own. The remaining systems are solved in blocks, keeping only the values for edges and self-loops.
    """
    pair_edges = pairs.selectExpr("node AS source", "system AS target")
    rounds, core_edges = eliminate_nodes(
        union_all([edges, pair_edges.withColumn("weight", lit(0.0))])
    )
    nodes = materialize(
        core_edges.selectExpr("explode(array(source, target)) AS node").distinct()
    )
    core_pairs = union_all(
        [
            core_edges.selectExpr("source AS node", "target AS system"),
            nodes.selectExpr("*", "node AS system"),
        ]
    )
    num_blocks = 1 + nodes.count() // SYSTEMS_PER_BLOCK

    def solve_block(block: int) -> DataFrame:
        block_nodes = nodes.filter(f"pmod(xxhash64(node), {num_blocks}) = {block}")
        values = _solve_iteratively(
            core_edges, block_nodes.selectExpr("node AS system", "node", "1d AS value")
        )
        pair_values = values.join(core_pairs, ["system", "node"], "left_semi")
        return pair_values.selectExpr("node AS source", "system AS target", "value")

    return_flows = union_all(
        materialize_with_cleanup(partial(solve_block, block))
        for block in range(num_blocks)
    )
    for elimination_round in reversed(rounds):
        return_flows = elimination_round.substitute_returns(return_flows)
    pair_flows = pair_edges.join(return_flows, ["source", "target"], "left")
    return pair_flows.selectExpr(
        "target AS system", "source AS node", "coalesce(value, 0) AS value"
    )


def _solve_iteratively(edges: DataFrame, inflow: DataFrame) -> DataFrame:
    if edges.isEmpty():
        return inflow
    transitions = materialize(_add_self_loops(edges, inflow))
    hot_keys = find_hot_keys(transitions, "source")
    state = inflow.selectExpr("system", "node", "value AS b", "value AS x")
    min_residual = np.inf
    for _ in range(MAX_CYCLES):
        krylov_vectors = materialize(_take_steps(state, transitions, hot_keys))
        gram_matrix, inflow_norm, solution_norm = _inner_products(krylov_vectors)
        min_residual = min(min_residual, np.sqrt(gram_matrix[0, 0]))
        weights, residual = _minimise_residual(gram_matrix, min_residual)
        update_expr = " + ".join(
            f"{weight:.17e} * r{step}" for step, weight in enumerate(weights)
        )
        state = krylov_vectors.selectExpr(
            "system", "node", "b", f"x + ({update_expr}) AS x"
        )
        if residual <= TOLERANCE * inflow_norm + _ROUNDING * solution_norm:
            return state.selectExpr("system", "node", "x AS value")
    raise RuntimeError(
        f"the flow did not settle within {MAX_CYCLES * STEPS_PER_CYCLE} steps"
    )


def _add_self_loops(edges: DataFrame, inflow: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop per node, which carries the node's existing columns into the next step.

    Each step then reads the previous one only once, so the query plan grows linearly with the number of steps.
    """
    nodes = (
        edges.selectExpr("target AS node").unionByName(inflow.select("node")).distinct()
    )
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0d AS weight", "1d AS stay"
    )
    return edges.selectExpr(
        "source", "target", "double(weight) AS weight", "0d AS stay"
    ).unionByName(self_loops)


def _take_steps(
    state: DataFrame, transitions: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the Krylov vectors: the residual ``r0`` = b + Ax - x, then ``r1`` = A r0, ``r2`` = A r1 and so on."""

    def propagate(vectors: DataFrame, input_col: str, output_col: str) -> DataFrame:
        passthrough_aggs = [
            expr(f"sum(stay * {name}) AS {name}")
            for name in vectors.columns
            if name not in ("system", "node")
        ]
        return (
            lookup_join(
                transitions, vectors.withColumnRenamed("node", "source"), hot_keys
            )
            .groupBy("system", expr("target AS node"))
            .agg(*passthrough_aggs, expr(f"sum(weight * {input_col}) AS {output_col}"))
        )

    krylov_vectors = propagate(state, "x", "r0").withColumn("r0", expr("b + r0 - x"))
    for step in range(STEPS_PER_CYCLE):
        krylov_vectors = propagate(krylov_vectors, f"r{step}", f"r{step + 1}")
    return krylov_vectors


def _inner_products(krylov_vectors: DataFrame) -> tuple[np.ndarray, float, float]:
    """Return the Gram matrix of the Krylov vectors, and the L2 norms of the inflow and the solution."""
    rows, columns = np.triu_indices(STEPS_PER_CYCLE + 1)
    terms = [f"r{row} * r{column}" for row, column in zip(rows, columns)] + [
        "b * b",
        "x * x",
    ]
    *sums, b_norm_sq, x_norm_sq = krylov_vectors.selectExpr(
        *(f"coalesce(sum({term}), 0)" for term in terms)
    ).first()
    gram_matrix = np.zeros((STEPS_PER_CYCLE + 1,) * 2)
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = sums
    return gram_matrix, np.sqrt(b_norm_sq), np.sqrt(x_norm_sq)


def _minimise_residual(
    gram_matrix: np.ndarray, min_residual: float
) -> tuple[np.ndarray, float]:
    """Return the weights w that minimise the residual of x + sum(w[j] * r[j]), and a bound on that residual.

    Adding r[j] to x subtracts r[j] - r[j + 1] from the residual, which makes this a least-squares problem. If its
    solution does not halve ``min_residual``, fall back to fixed-point iteration, which always converges.
    """
    differences = np.eye(STEPS_PER_CYCLE + 1, STEPS_PER_CYCLE) - np.eye(
        STEPS_PER_CYCLE + 1, STEPS_PER_CYCLE, -1
    )
    normal_matrix = differences.T @ gram_matrix @ differences
    scale = np.sqrt(np.where(normal_matrix.diagonal() > 0, normal_matrix.diagonal(), 1))
    scaled_weights = np.linalg.lstsq(
        normal_matrix / np.outer(scale, scale),
        differences.T @ gram_matrix[0] / scale,
        rcond=1e-14,
    )[0]
    weights = scaled_weights / scale
    residual_coeffs = np.eye(STEPS_PER_CYCLE + 1)[0] - differences @ weights
    residual = np.sqrt(max(residual_coeffs @ gram_matrix @ residual_coeffs, 0))
    if residual > min_residual / 2:
        return np.ones(STEPS_PER_CYCLE), np.sqrt(gram_matrix[-1, -1])
    return weights, max(
        residual, _BEST_GAIN * np.abs(residual_coeffs) @ np.sqrt(gram_matrix.diagonal())
    )
