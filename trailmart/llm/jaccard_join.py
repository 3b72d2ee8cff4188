"""Exact near-duplicate clustering using a size-aware heavy-light join (based on Deng, Tao and Li, SIGMOD 2018).

With shingles in a global order, rarest first, the first c shingles shared by two similar sets fall within
prefixes of known length. The join applies this prefix filter in two ways:

- A *light* set, one below the size boundary, enumerates the two-shingle subsets of its prefix. Similar light
  sets share a subset, while dissimilar ones rarely do.
- A *heavy* set has too many subsets to enumerate. It uses the posting lists of its prefix shingles, which also
  include the light sets large enough to match it. Its c grows with its size: it needs a candidate in c lists,
  which filters out long texts that share only a few shingles by chance.

The boundary is the size that minimizes the estimated cost of both parts. Posting lists are never expanded into
pairs. Lists with the same hub document are merged into a neighbourhood, which is partitioned into tiles of
bounded size, and each tile emits only the edges of a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    expr,
    lead,
    min_by,
    monotonically_increasing_id,
)

from trailmart.llm.batches import (
    iter_chunks,
    to_list_array,
    map_batches,
    map_texts,
    find_run_bounds,
)
from trailmart.llm.jaccard_tiles import link_tiles
from trailmart.llm.shingles import compute_shingle_sets
from trailmart.operators.components import connected_components
from trailmart.operators.joins import broadcast_if_small
from trailmart.operators.skew import lookup_join_stored
from trailmart.storage.scratch import materialize

TILE_SHINGLES = 1 << 17
MAX_COMMON_SHINGLES = 1 << 20

# A shingle's sort key packs its frequency level (log2 of its count, or 0 if rare) into the bits above its hash.
_HASH_BITS = 58
_MAX_LEVEL = 31
_FILTER_BITS = 23
_CHUNKS_PER_COUNT = 20

# A set's required hit count c increases by one per this many shingles.
_SHINGLES_PER_HIT = 64

# Subset enumeration is quadratic in the set size, so a boundary above this is never optimal.
_MAX_BOUNDARY = 4096


def find_similarity_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    boundary: int | None = None,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components by Jaccard similarity >= ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and
    ``component_size`` (its number of distinct ids). ``boundary`` and ``tile_shingles`` affect only performance.

    The threshold is inclusive. Null texts and texts without words match nothing. Texts are never truncated.
    Rows that share an id are treated as one document, which can match through any of its texts. Rows with a null
    id are excluded from matching and get a null group. Other columns are ignored; empty input gives empty output.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0.5 < exact_threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    documents = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    summarize = partial(
        _compute_set_summaries,
        _broadcast_common_shingles(documents, shingle_words),
        exact_threshold,
        shingle_words,
    )
    summary_schema = (
        "size int, digest binary, rarity tinyint, levels int, prefix array<bigint>"
    )
    summaries = map_texts(documents, ["doc_id"], summary_schema, summarize)
    sets = materialize(summaries.withColumn("row", monotonically_increasing_id()))

    valid_sets = sets.filter("doc_id IS NOT NULL AND size > 0")
    duplicates = materialize(_find_duplicate_sets(valid_sets))
    distinct_sets = valid_sets.join(
        broadcast_if_small(duplicates).select("row"), "row", "left_anti"
    )
    boundary = (
        choose_size_boundary(distinct_sets, exact_threshold)
        if boundary is None
        else boundary
    )
    members = materialize(
        _build_neighbourhoods(
            _filter_candidate_postings(
                _build_postings(distinct_sets, exact_threshold, boundary),
                exact_threshold,
                boundary,
            )
        )
    )

    find_edges = partial(
        link_tiles, documents, threshold=exact_threshold, width=shingle_words
    )
    hubs = materialize(
        members.groupBy("hub").agg(ceil(F.sum("size") / tile_shingles).alias("blocks"))
    )
    edges = find_edges(_assign_block_tiles(members, hubs)).unionByName(
        duplicates.selectExpr("original AS a", "doc_id AS b")
    )
    components = connected_components(edges)

    multi_block_hubs = hubs.filter("blocks > 1").select("hub")
    if not multi_block_hubs.isEmpty():
        assignments = _assign_cross_block_tiles(
            lookup_join_stored(members, multi_block_hubs, "hub"),
            components,
            tile_shingles,
        )
        cross_block_edges = materialize(find_edges(assignments))
        if not cross_block_edges.isEmpty():
            components = connected_components(cross_block_edges.union(components))
    return _with_groups(
        sets.selectExpr("doc_id", "bigint(size) AS n_shingles"), components
    )


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the minimum size of a heavy set, chosen to minimize the estimated number of postings.

    A light set costs one posting per subset. A heavy set costs one per prefix shingle, plus a full scan of the
    set for each frequency level of common shingles in its prefix, since each level adds it to a neighbourhood.
    """
    max_missing = _max_missing_shingles_expr(threshold)
    light_cost = f"({max_missing} + 2) * ({max_missing} + 1) DIV 2"
    heavy_cost = f"{max_missing} + {_required_hits_expr('size')} + levels * size"
    cost_delta_by_size = (
        sets.filter(f"size < {_MAX_BOUNDARY}")
        .groupBy("size")
        .agg(expr(f"sum({light_cost} - ({heavy_cost}))"))
    )
    sizes, cost_deltas = zip((0, 0), *sorted(cost_delta_by_size.collect()))
    cumulative_costs = np.cumsum(cost_deltas)
    return 1 + sizes[np.flatnonzero(cumulative_costs == cumulative_costs.min())[-1]]


def _max_missing_shingles_expr(threshold: Fraction) -> str:
    """Return a SQL expression for the maximum number of a set's shingles that a similar set can be missing."""
    return f"({threshold.denominator - threshold.numerator}L * size DIV {threshold.denominator})"


def _required_hits_expr(size_expr: str) -> str:
    return f"(1 + ({size_expr}) DIV {_SHINGLES_PER_HIT})"


def _broadcast_common_shingles(documents: DataFrame, width: int) -> Broadcast:
    """Broadcast the frequency levels of up to ``MAX_COMMON_SHINGLES`` of the most common shingles, which sort last.

    Each task reports only the shingles that repeat within the texts it holds in memory, which avoids shuffling
    all shingles. The ordering does not affect the result, but a good one keeps posting lists short.
    """
    partial_counts = map_batches(
        documents.select("text"),
        partial(_count_repeated_shingles, width),
        "shingle bigint, sets bigint",
    )
    level_col = expr(f"least(int(log2(sum(sets))), {_MAX_LEVEL}) AS level")
    levels = materialize(partial_counts.groupBy("shingle").agg(level_col))
    min_level = _MAX_LEVEL + 1
    remaining_capacity = MAX_COMMON_SHINGLES
    for level, count in sorted(levels.groupBy("level").count().collect(), reverse=True):
        remaining_capacity -= count
        if remaining_capacity >= 0:
            min_level = level

    table = levels.filter(f"level >= {min_level}").toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    order = np.argsort(shingles)
    prefilter[shingles >> (64 - _FILTER_BITS)] = True
    return documents.sparkSession.sparkContext.broadcast(
        (prefilter, shingles[order], table["level"].to_numpy()[order])
    )


def _count_repeated_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shingles_by_chunk = (
        np.concatenate(compute_shingle_sets(chunk["text"], width))
        for chunk in iter_chunks(batches)
    )
    for shingles in map(np.concatenate, batched(shingles_by_chunk, _CHUNKS_PER_COUNT)):
        shingles.sort()
        repeats = shingles[1:][shingles[1:] == shingles[:-1]]
        bounds = find_run_bounds(repeats)
        yield pa.record_batch(
            {
                "shingle": repeats[bounds[:-1]].view(np.int64),
                "sets": np.diff(bounds) + 1,
            }
        )


def _compute_set_summaries(
    common: Broadcast, threshold: Fraction, width: int, texts: pa.Array
) -> list:
    """Compute each text's set size, digest, percentage of rare shingles, prefix level count and prefix.

    The prefix is long enough whether the set is classified as light or heavy.
    """
    prefilter, common_shingles, common_levels = common.value
    sets = compute_shingle_sets(texts, width)
    sizes = list(map(len, sets))
    shingles = np.concatenate(sets)
    sort_keys = (shingles >> (64 - _HASH_BITS)).view(np.int64)
    candidate_idx = np.flatnonzero(prefilter[sort_keys >> (_HASH_BITS - _FILTER_BITS)])
    common_idx = np.minimum(
        np.searchsorted(common_shingles, shingles[candidate_idx]),
        len(common_shingles) - 1,
    )
    sort_keys[candidate_idx] |= (
        common_levels[common_idx]
        * (common_shingles[common_idx] == shingles[candidate_idx])
    ).astype(np.int64) << _HASH_BITS

    rarities, level_counts, prefixes = [], [], []
    for sorted_set in map(np.sort, np.split(sort_keys, np.cumsum(sizes)[:-1])):
        size = len(sorted_set)
        rare_count = int(sorted_set.searchsorted(1 << _HASH_BITS))
        prefixes.append(
            sorted_set[
                : size - math.ceil(threshold * size) + 2 + size // _SHINGLES_PER_HIT
            ]
        )
        rarities.append(100 * rare_count // max(size, 1))
        level_counts.append(
            len(set((prefixes[-1][rare_count:-1] >> _HASH_BITS).tolist()))
        )
    return [
        sizes,
        list(map(xxhash.xxh3_128_digest, sets)),
        rarities,
        level_counts,
        to_list_array(prefixes, np.int64),
    ]


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return every ``row`` except the first of each distinct set, with its ``doc_id`` and the ``original`` id."""
    rows = sets.select("digest", "row", "doc_id")
    first_rows = rows.groupBy("digest").agg(
        F.min("row").alias("first_row"),
        min_by("doc_id", "row").alias("original"),
        F.count("*").alias("rows"),
    )
    duplicate_groups = lookup_join_stored(
        rows, materialize(first_rows.filter("rows > 1")), "digest"
    )
    return duplicate_groups.filter("row != first_row").select(
        "row", "doc_id", "original"
    )


def _build_postings(sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Build the inverted index: subset postings for light sets, shingle postings for heavy sets and their candidates.

    ``reach`` is the maximum size of a similar set, assuming ``signature`` is among the first that the two share.
    Single-shingle sets match only their exact duplicates, so they get no postings.
    """
    (numerator, denominator), max_missing, required_hits = (
        threshold.as_integer_ratio(),
        _max_missing_shingles_expr(threshold),
        _required_hits_expr("size"),
    )

    def to_postings(df: DataFrame, signature: str, max_overlap: str) -> DataFrame:
        reach_expr = f"int({numerator + denominator}L * ({max_overlap}) DIV {numerator} - size) AS reach"
        return df.selectExpr(
            f"{signature} AS signature", "doc_id", "size", "rarity", reach_expr
        )

    shingles = sets.filter("size > 1").selectExpr(
        "*", "posexplode(prefix) AS (place, shingle)"
    )
    heavy = shingles.filter(
        f"size >= {math.ceil(threshold * boundary)} AND place < {max_missing} + {required_hits}"
    )
    light = shingles.filter(f"size < {boundary} AND place < {max_missing} + 2")
    light = light.selectExpr("*", "explode(slice(prefix, 1, place)) AS earlier")
    subset_signature = (
        f"earlier ^ shiftrightunsigned(xxhash64(earlier, shingle), {64 - _HASH_BITS})"
    )
    return to_postings(heavy, "shingle", f"size - place + {required_hits} - 1").union(
        to_postings(light, subset_signature, "size - place + 1")
    )


def _filter_candidate_postings(
    postings: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Keep postings that could produce a match, for sets with enough of them to match their smallest candidate.

    Posting lists of rare signatures are short, so they are sorted by size to prune sets with no possible match,
    which removes nearly all of them. Lists of common signatures can be huge, so they are only aggregated.
    """
    size_window = Window.partitionBy("signature").orderBy("size", "doc_id")
    has_smaller_candidate = F.max("reach").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("size")
    has_larger_candidate = lead("size").over(size_window) <= col("reach")
    is_rare = col("signature") < 1 << _HASH_BITS
    rare_postings = (
        postings.filter(is_rare)
        .withColumn("fits", has_smaller_candidate | has_larger_candidate)
        .filter("fits")
        .drop("fits")
    )
    candidate_postings = materialize(rare_postings.union(postings.filter(~is_rare)))

    required_hits = f"if(size < {boundary}, 1, {_required_hits_expr(f'size - {_max_missing_shingles_expr(threshold)}')})"
    candidate_docs = (
        candidate_postings.groupBy("doc_id")
        .agg(expr(f"count(*) >= min({required_hits}) AS enough"))
        .filter("enough")
    )
    return materialize(
        lookup_join_stored(
            candidate_postings, materialize(candidate_docs.select("doc_id")), "doc_id"
        )
    )


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return rows of ``hub``, ``doc_id`` and ``size`` such that any two similar sets share a hub.

    A posting list's hub is the member with the lowest percentage of rare shingles. In a cluster of near
    duplicates, this is the most representative document.
    """
    list_stats = postings.groupBy("signature").agg(
        expr("min(struct(rarity, doc_id)).doc_id AS hub"),
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
        expr("count(*) AS length"),
    )
    hub_postings = lookup_join_stored(
        postings,
        materialize(list_stats.filter("length > 1").drop("length")),
        "signature",
    )
    return (
        hub_postings.filter("size <= most_reach AND reach >= least_size")
        .select("hub", "doc_id", "size")
        .distinct()
    )


def _assign_block_tiles(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into blocks (usually just one), replicating its hub to every block."""
    non_hub_members = lookup_join_stored(members.filter("doc_id != hub"), hubs, "hub")
    assignments = non_hub_members.selectExpr(
        "hub", "pmod(xxhash64(hub, doc_id), blocks) AS tile", "doc_id"
    )
    hub_assignments = hubs.selectExpr(
        "hub", "explode(sequence(0, blocks - 1)) AS tile", "hub AS doc_id"
    )
    return assignments.union(hub_assignments).withColumn("label", col("doc_id"))


def _assign_cross_block_tiles(
    members: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign tiles that cover the pairs in multi-block neighbourhoods that are not yet connected.

    Each large component gets its own partition and is never compared with itself. Small components are pooled.
    Each block is paired with every block of the other partitions, and pooled blocks are also paired with each other.
    """

    def estimate_blocks(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg((F.sum("size") / tile_shingles).alias("blocks"))

    labelled = lookup_join_stored(
        members, components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("label", coalesce("component", "doc_id"))
    labelled = labelled.withColumn("part", concat_ws(":", "hub", "label"))
    large_partitions = materialize(
        estimate_blocks(labelled, "part")
        .filter("blocks >= 0.25")
        .selectExpr("part", "false AS pooled")
    )
    partitioned = lookup_join_stored(labelled, large_partitions, "part", "left").fillna(
        {"pooled": True}
    )
    partitioned = materialize(
        partitioned.withColumn("part", expr("if(pooled, string(hub), part)"))
    )

    partitions = materialize(
        estimate_blocks(partitioned, "hub", "part", "pooled").withColumn(
            "blocks", ceil("blocks")
        )
    )
    partition_pairs = partitions.join(
        partitions.selectExpr("hub", "part AS other", "blocks AS other_blocks"), "hub"
    )
    partition_pairs = materialize(
        partition_pairs.filter("pooled OR part != other").drop("hub", "pooled")
    )
    block_expr = "concat_ws('/', part, pmod(xxhash64(doc_id), blocks))"
    tile_expr = (
        f"sort_array(array({block_expr}, concat_ws('/', other, other_block))) AS tile"
    )
    return (
        lookup_join_stored(partitioned, partition_pairs, "part")
        .selectExpr("*", "explode(sequence(0, other_blocks - 1)) AS other_block")
        .selectExpr("hub", tile_expr, "doc_id", "label")
    )


def _with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("ids")
    )
    doc_components = lookup_join_stored(
        components, materialize(component_stats), "component"
    ).selectExpr("node AS doc_id", "least", "ids")
    return lookup_join_stored(
        df, materialize(doc_components), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "nvl2(doc_id, coalesce(ids, 1), NULL) AS component_size",
    )
