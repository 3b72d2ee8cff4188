"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

Vectors are first lifted onto the unit sphere with one extra dimension, so that a larger inner product means a
smaller distance (Neyshabur and Srebro, ICML 2015). Queries and data are assigned to the cell of their nearest pivot.
Per-cell statistics bound the distance from a query's pivot to its k-th neighbour. Neighbouring query cells are
grouped, each group receives only the data within its bounds, and top-k is computed locally in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from trailmart.llm.batches import find_run_bounds
from trailmart.operators.grouping import top_n_per_group
from trailmart.storage.scratch import materialize

MAX_PIVOTS = 2048
TILE_QUERIES = 2048
TILE_ROWS = 4096

_SAMPLE_PER_PIVOT = 4
_BLOCK_ROWS = 512
# Tolerance added to every bound, because distances are derived from inner products with rounding error.
_MARGIN = 1e-6


class _PivotSpace(NamedTuple):
    """The lifted pivots and the maximum L2 norm of the data vectors (``longest``)."""

    pivots: np.ndarray
    longest: float


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    tile_queries: int = TILE_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return up to ``k`` data rows with the largest inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``,
    a double that is exact for integers up to 2^53. Ties are broken by the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    queries, data = route_to_groups(queries, data, k, tile_queries)
    query_tiles = _tile_count_expr(queries, tile_queries)
    data_tiles = _tile_count_expr(data, tile_rows)
    queries = queries.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {query_tiles}) AS lane",
        f"explode(sequence(0L, {data_tiles} - 1)) AS slice",
    )
    data = data.selectExpr(
        "*",
        f"explode(sequence(0L, {query_tiles} - 1)) AS lane",
        f"pmod(xxhash64(vec_id), {data_tiles}) AS slice",
    )
    tiles = queries.groupBy("group", "lane", "slice").cogroup(
        data.groupBy("group", "lane", "slice")
    )
    candidates = tiles.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k),
        "query_id bigint, vec_id bigint, score double",
    )
    return top_n_per_group(candidates, ["query_id"], "score", ["vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def route_to_groups(
    queries: DataFrame, data: DataFrame, k: int, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each query to a ``group``, and replicate each data row to every ``group`` that may need it."""
    if k < 1:
        raise ValueError("k must be at least 1")
    sc = data.sparkSession.sparkContext
    queries, data = materialize(_clean_embeddings(queries)), materialize(
        _clean_embeddings(data)
    )
    norm_sql = "sqrt(aggregate(embedding, 0D, (sum, x) -> sum + x * x))"
    num_rows, width, max_norm = data.selectExpr(
        "count(*)", "max(size(embedding))", f"max({norm_sql})"
    ).first()
    if not num_rows or queries.isEmpty():
        return tuple(df.limit(0).withColumn("group", lit(0)) for df in (queries, data))

    num_pivots = min(MAX_PIVOTS, math.isqrt(num_rows))
    sample_ids = (
        data.select("vec_id")
        .orderBy(xxhash64("vec_id"))
        .limit(_SAMPLE_PER_PIVOT * num_pivots)
    )
    sample = data.join(broadcast(sample_ids), "vec_id").toArrow().sort_by("vec_id")
    pivots = _select_farthest_pivots(
        _lift_to_unit_sphere(
            _to_matrix(sample["embedding"].combine_chunks(), width), max_norm
        ),
        num_pivots,
    )
    space = sc.broadcast(tuple(_PivotSpace(pivots, max_norm)))
    schema = "vec_id bigint, embedding array<double>, cell int, distance double"
    queries = materialize(
        queries.mapInArrow(partial(_assign_cells, space, True), schema)
    )
    data_cells = data.mapInArrow(
        partial(_assign_cells, space, False), schema
    ).selectExpr("cell", "-distance AS nearness")

    # Keep k + 1 rows per cell, because a query's own row may be among the nearest.
    nearest = top_n_per_group(data_cells, ["cell"], "nearness", [], k + 1).toArrow()
    cell_stats = (
        queries.groupBy("cell")
        .agg(F.count("*").alias("queries"), F.max("distance").alias("radius"))
        .toArrow()
    )
    cells, groups, bounds = _plan_query_groups(
        pivots, cell_stats, nearest, k, group_size
    )

    plan = sc.broadcast((cells, find_run_bounds(groups)[:-1], bounds))
    routed = data.mapInArrow(
        partial(_replicate_to_groups, space, plan),
        "vec_id bigint, embedding array<double>, to array<int>",
    )
    cell_to_group = ", ".join(f"{cell}, {group}" for cell, group in zip(cells, groups))
    return (
        queries.selectExpr(
            "vec_id", "embedding", f"map({cell_to_group})[cell] AS group"
        ),
        materialize(routed).selectExpr("vec_id", "embedding", "explode(to) AS group"),
    )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    return (
        typed.filter(f"vec_id IS NOT NULL AND {is_finite}")
        .groupBy("vec_id")
        .agg(expr("min(embedding) AS embedding"))
    )


def _tile_count_expr(df: DataFrame, tile_size: int) -> str:
    """Return a SQL expression for the number of tiles needed for a row's ``group``.

    The counts are safe to collect because the number of groups is bounded by the number of pivots.
    """
    counts = df.groupBy("group").count().collect()
    entries = ", ".join(
        f"{group}, {math.ceil(count / tile_size)}L" for group, count in counts
    )
    return f"coalesce(map({entries})[group], 1L)" if counts else "1L"


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` distinct pivots from ``sample`` by farthest-first traversal."""
    selected = []
    min_distances = np.full(len(sample), np.inf)
    while len(selected) < num_pivots and min_distances.max() > _MARGIN:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pivot_distances(sample, sample[selected[-1]])
        )
    return sample[selected]


def _plan_query_groups(
    pivots: np.ndarray, cell_stats: pa.Table, nearest: pa.Table, k: int, group_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query cells in nearest-neighbour tour order, with each cell's group and distance bound.

    If a cell's queries lie within ``radius`` of its pivot, and k + 1 data rows within ``knn_bound``, then every query
    has k neighbours within ``radius + knn_bound`` of itself, and so within ``2 * radius + knn_bound`` of the pivot.
    """
    cells, sizes, radii = (
        column.to_numpy() for column in cell_stats.sort_by("cell").columns
    )
    distances = _pivot_distances(pivots[cells], pivots)
    data_cells = nearest["cell"].to_numpy()
    neg_distances = nearest["nearness"].to_numpy()
    knn_bound = np.array(
        [
            (
                np.partition(row[data_cells] - neg_distances, k)[k]
                if len(data_cells) > k
                else np.inf
            )
            for row in distances
        ]
    )

    tour = [0]
    groups = [0]
    current_size = sizes[0]
    tour_distances = distances[:, cells]
    for _ in cells[1:]:
        tour_distances[:, tour[-1]] = np.inf
        tour.append(tour_distances[tour[-1]].argmin())
        is_full = current_size + sizes[tour[-1]] > group_size
        groups.append(groups[-1] + int(is_full))
        current_size = sizes[tour[-1]] + (0 if is_full else current_size)
    return cells[tour], np.array(groups), (2 * radii + knn_bound)[tour] + _MARGIN


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _lift_to_unit_sphere(vectors: np.ndarray, norm: float | np.ndarray) -> np.ndarray:
    scaled = vectors / np.where(norm > 0, norm, 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ pivots.T, 0))


def _iter_lifted_blocks(
    space: _PivotSpace, are_queries: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            vectors = _to_matrix(block["embedding"], space.pivots.shape[1] - 1)
            norm = (
                np.linalg.norm(vectors, axis=1, keepdims=True)
                if are_queries
                else space.longest
            )
            yield block, _lift_to_unit_sphere(vectors, norm)


def _assign_cells(
    shipped: Broadcast, are_queries: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    space = _PivotSpace(*shipped.value)
    for block, points in _iter_lifted_blocks(space, are_queries, batches):
        distances = _pivot_distances(points, space.pivots)
        with_cell = block.append_column(
            "cell", pa.array(distances.argmin(axis=1), pa.int32())
        )
        # Only a zero query has a last coordinate of 1. It ties on every data row, so its cell needs all of them.
        is_zero_query = are_queries & (points[:, -1] == 1)
        yield with_cell.append_column(
            "distance", pa.array(np.where(is_zero_query, np.inf, distances.min(axis=1)))
        )


def _replicate_to_groups(
    shipped: Broadcast, plan: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    space, (cells, group_starts, bounds) = _PivotSpace(*shipped.value), plan.value
    for block, points in _iter_lifted_blocks(space, False, batches):
        in_range = np.logical_or.reduceat(
            _pivot_distances(points, space.pivots[cells]) <= bounds,
            group_starts,
            axis=1,
        )
        offsets = np.cumsum([0, *in_range.sum(axis=1)], dtype=np.int32)
        yield block.append_column(
            "to",
            pa.ListArray.from_arrays(offsets, np.nonzero(in_range)[1].astype(np.int32)),
        )


def _top_k_in_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return each query's top k rows in one tile. Data is sorted by id so that ties resolve to the smaller id."""
    data = data.sort_by("vec_id")
    vectors = data["embedding"].combine_chunks()
    width = vectors.value_lengths().to_numpy().max(initial=0)
    query_matrix = _to_matrix(queries["embedding"].combine_chunks(), width)
    data_matrix = _to_matrix(vectors, width)
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()

    results = [(query_ids[:0], data_ids[:0], np.empty(0))]
    for start in range(0, len(queries), _BLOCK_ROWS):
        block_query_ids = query_ids[start : start + _BLOCK_ROWS]
        scores = query_matrix[start : start + _BLOCK_ROWS] @ data_matrix.T
        rows = np.arange(len(block_query_ids))
        scores[block_query_ids[:, None] == data_ids] = -np.inf
        for _ in range(min(k, len(data_ids))):
            best = scores.argmax(axis=1)
            is_valid = scores[rows, best] > -np.inf
            results.append(
                (
                    block_query_ids[is_valid],
                    data_ids[best][is_valid],
                    scores[rows, best][is_valid],
                )
            )
            scores[rows, best] = -np.inf
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
