"""Verification stage of the Jaccard join: exact posting list scans within tiles of bounded size."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, collect_set, lit, struct

from trailmart.llm.batches import CHUNK_BYTES, map_batches, find_run_bounds
from trailmart.llm.shingles import compute_shingle_sets
from trailmart.operators.joins import broadcast_if_small
from trailmart.storage.scratch import materialize


def link_tiles(
    documents: DataFrame, seats: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between labels that connect all similar documents within each tile.

    ``seats`` assigns each ``doc_id`` to tiles (``hub``, ``tile``) with a ``label``. Documents with the same label
    are already connected. A tile with n labels emits fewer than n edges, regardless of how many pairs are similar.
    """
    nonblank_docs = documents.select("doc_id", "text").filter(
        btrim("text", lit(string.whitespace)) != ""
    )
    assigned_docs = nonblank_docs.join(broadcast_if_small(materialize(seats)), "doc_id")
    tiles = assigned_docs.groupBy("hub", "tile").agg(
        collect_set(struct("label", "text")).alias("members")
    )
    bytes_expr = "aggregate(members, 0L, (bytes, member) -> bytes + octet_length(member.text)) AS bytes"
    find_edges = partial(_link_batches, threshold, width)
    return map_batches(
        tiles.selectExpr("hub", "members", bytes_expr), find_edges, "a bigint, b bigint"
    )


def _link_batches(
    threshold: Fraction, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            find_run_bounds(
                np.cumsum(batch["bytes"].to_numpy()) // CHUNK_BYTES
            ).tolist()
        ):
            tiles = batch.slice(start, stop - start)
            members = tiles["members"].flatten()
            labelled_sets = zip(
                members.field("label").to_pylist(),
                compute_shingle_sets(members.field("text"), width),
            )
            edges = []
            for hub, member_count in zip(
                tiles["hub"].to_pylist(), tiles["members"].value_lengths().to_pylist()
            ):
                edges += _find_spanning_edges(
                    list(islice(labelled_sets, member_count)), hub, threshold
                )
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )


def _find_spanning_edges(
    members: list[tuple[int, np.ndarray]], hub: int, threshold: Fraction
) -> list[tuple[int, int]]:
    """Find spanning edges by scanning one set of the largest component, then every set not yet connected to it.

    A scan reads the posting list of each of a set's shingles to compute its exact overlap with all other sets.
    Any two skipped sets are already connected, so a cluster of near duplicates needs only one scan.
    """
    label_counts = Counter(label for label, _ in members)
    members.sort(
        key=lambda member: (-label_counts[member[0]], member[0] != hub, member[0])
    )
    labels = np.array([label for label, _ in members])
    sizes = np.array([len(shingles) for _, shingles in members])
    posting_shingles = np.concatenate([shingles for _, shingles in members])
    order = np.argsort(posting_shingles)
    posting_shingles = posting_shingles[order]
    posting_members = np.repeat(np.arange(len(members)), sizes)[order]

    edges = []
    for member_idx, (_, shingles) in enumerate(members):
        if member_idx and labels[member_idx] == labels[0]:
            continue
        ends = np.searchsorted(posting_shingles, shingles, "right")
        lengths = ends - np.searchsorted(posting_shingles, shingles)
        posting_idx = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        overlap = np.bincount(posting_members[posting_idx], minlength=len(members))
        is_similar = threshold.denominator * overlap >= threshold.numerator * (
            sizes + len(shingles) - overlap
        )
        root_label, *other_labels = dict.fromkeys(labels[is_similar].tolist())
        if other_labels:
            edges += [(root_label, other_label) for other_label in other_labels]
            labels[np.isin(labels, other_labels)] = root_label
    return edges
