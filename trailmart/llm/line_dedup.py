"""Remove boilerplate lines by probing a sharded minimal perfect hash, without shuffling or joining individual lines.

Texts are split on line feeds. Each line is normalized by trimming ASCII whitespace and lowercasing A-Z, then
keyed by its 128-bit hash. The first pass computes the document frequency of each distinct hash and builds one
``CountTable`` per shard. The second pass looks up each document's lines in those tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from trailmart.llm.batches import to_utf8_bytes, iter_chunks, map_batches, map_texts
from trailmart.llm.perfect_hash import CountTable
from trailmart.operators.joins import is_broadcastable
from trailmart.storage.scratch import materialize

SHARD_KEYS = 1 << 16
PROBES_PER_TASK = 1 << 20
BLOCK_BYTES = 16 << 20

_RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"


@dataclass(frozen=True)
class LineIndex:
    """A materialized table with one row per ``shard``, the number of lines counted, and the minimum indexed count."""

    shards: DataFrame
    shard_count: int
    line_count: int
    min_documents: int


def build_line_index(
    documents: DataFrame, min_documents: int = 2, shard_keys: int = SHARD_KEYS
) -> LineIndex:
    """Build an index from each distinct line hash in ``text`` to the number of rows that contain it.

    Most lines occur once. Hashes found in fewer than ``min_documents`` rows are not stored, so their lookups fail
    the fingerprint check. The index can be reused for any threshold of ``min_documents`` or higher.
    """
    partial_counts = map_batches(
        documents.select("text"),
        _count_lines,
        "high bigint, low bigint, documents bigint",
    )
    counts = materialize(
        partial_counts.groupBy("high", "low").agg(F.sum("documents").alias("documents"))
    )
    is_indexed = col("documents") >= min_documents
    key_count, line_count = counts.agg(count_if(is_indexed), F.sum("documents")).first()
    shard_count = 1 + key_count // shard_keys
    sharded_counts = counts.filter(is_indexed).withColumn(
        "shard", pmod("high", lit(shard_count))
    )
    shards = sharded_counts.groupBy("shard").applyInArrow(
        _build_shard, f"shard bigint, {CountTable.COLUMNS}"
    )
    return LineIndex(materialize(shards), shard_count, line_count or 0, min_documents)


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    keep: Sequence[str] = ("doc_id",),
    index: LineIndex | None = None,
) -> DataFrame:
    """Remove from each ``text`` all lines whose normalized form appears in at least ``min_documents`` documents.

    Returns one row per input row: the ``keep`` columns, the cleaned ``text``, ``n_lines`` before removal and
    ``n_dropped``. Counts come from ``index``, which is built from ``documents`` by default.

    Blank lines are always kept. A null or empty text counts as one blank line and is returned unchanged; a text
    with all its lines removed becomes empty. Texts are never truncated. Duplicate rows count as separate
    documents, nulls in ``keep`` pass through, other columns are ignored, and empty input gives empty output.
    """
    if min_documents < (index.min_documents if index else 1):
        raise ValueError(
            "min_documents must be at least 1, and at least that of the index"
        )
    index = index or build_line_index(documents, min(2, min_documents))
    keep = [
        name
        for name in keep
        if name.lower() not in StructType.fromDDL(_RESULT_SCHEMA).names
    ]
    probe_index = (
        _probe_broadcast_index
        if is_broadcastable(index.shards)
        else _probe_sharded_index
    )
    return probe_index(documents.select(*keep, "text"), index, min_documents)


def _probe_broadcast_index(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Broadcast a small index and probe it locally to avoid shuffling the documents."""
    rows_by_shard = {
        row.pop("shard"): row for row in index.shards.toArrow().to_pylist()
    }
    broadcast_shards = documents.sparkSession.sparkContext.broadcast(rows_by_shard)
    shard_count = index.shard_count
    table_cache = {}

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        if not table_cache:
            table_cache.update(
                (shard, CountTable(**row))
                for shard, row in broadcast_shards.value.items()
            )
        doc_counts = np.zeros(len(keys), np.int64)
        shard_ids = keys.view(np.int64)[:, 0] % shard_count
        for shard, table in table_cache.items():
            doc_counts[shard_ids == shard] = table.counts(keys[shard_ids == shard])
        return doc_counts

    return map_texts(
        documents,
        documents.columns,
        _RESULT_SCHEMA,
        lambda texts: _drop_lines(texts, lookup_counts, min_documents),
    )


def _probe_sharded_index(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Probe a large, distributed index. Each block of documents looks up its hashes and builds a local count table.

    Hashes are deduplicated per block, so even a line that appears in every document does not cause skew.
    """
    text_bytes = (
        documents.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    block_id = pmod(
        xxhash64(monotonically_increasing_id()), lit(1 + text_bytes // BLOCK_BYTES)
    )
    blocks = materialize(
        documents.select(block_id.alias("block"), struct("*").alias("document"))
    )

    replica_count = 1 + index.line_count // (index.shard_count * PROBES_PER_TASK)
    probes = (
        map_batches(
            blocks.select("block", "document.text"),
            _iter_block_hashes,
            "block bigint, high bigint, low bigint",
        )
        .distinct()
        .selectExpr(
            "*",
            f"pmod(high, {index.shard_count}) AS shard",
            f"pmod(xxhash64(block, low), {replica_count}) AS copy",
        )
    )
    replicated_shards = index.shards.selectExpr(
        "*", f"explode(sequence(0L, {replica_count - 1}L)) AS copy"
    )
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        replicated_shards.groupBy("shard", "copy")
    )
    probe_results = cogrouped.applyInArrow(
        _lookup_shard_counts, "block bigint, high bigint, low bigint, documents bigint"
    )

    schema = StructType(
        [
            *documents.drop("text").schema.fields,
            *StructType.fromDDL(_RESULT_SCHEMA).fields,
        ]
    )

    def clean_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        table = CountTable(
            **CountTable.pack(
                _extract_keys(block_counts), block_counts["documents"].to_numpy()
            )
        )
        *passthrough_columns, texts = block["document"].combine_chunks().flatten()
        return pa.table(
            [*passthrough_columns, *_drop_lines(texts, table.counts, min_documents)],
            schema.names,
        )

    frequent_hashes = probe_results.filter(col("documents") >= min_documents)
    return (
        blocks.groupBy("block")
        .cogroup(frequent_hashes.groupBy("block"))
        .applyInArrow(clean_block, schema)
    )


def _hash_lines(text: bytes) -> list[bytes]:
    return [xxhash.xxh3_128_digest(line.strip()) for line in text.lower().split(b"\n")]


def _distinct_nonblank_hashes(text: bytes) -> set[bytes]:
    return set(_hash_lines(text)).difference(_hash_lines(b""))


def _hashes_to_keys(hashes_by_text: Sequence[Sequence[bytes]]) -> np.ndarray:
    return np.frombuffer(b"".join(map(b"".join, hashes_by_text)), "<u8").reshape(-1, 2)


def _extract_keys(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        high, low = (
            _hashes_to_keys(
                [
                    _distinct_nonblank_hashes(text)
                    for text in to_utf8_bytes(chunk["text"])
                ]
            )
            .view(np.int64)
            .T
        )
        grouped = pa.table({"high": high, "low": low}).group_by(
            ["high", "low"], use_threads=False
        )
        yield from grouped.aggregate([([], "count_all")]).rename_columns(
            ["high", "low", "documents"]
        ).to_batches()


def _build_shard(counts: pa.Table) -> pa.Table:
    packed_table = CountTable.pack(
        _extract_keys(counts), counts["documents"].to_numpy()
    )
    return pa.Table.from_pylist([{"shard": counts["shard"][0].as_py(), **packed_table}])


def _iter_block_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashes = [
            _distinct_nonblank_hashes(text) for text in to_utf8_bytes(chunk["text"])
        ]
        block_ids = np.repeat(chunk["block"].to_numpy(), list(map(len, hashes)))
        yield pa.record_batch(
            [block_ids, *_hashes_to_keys(hashes).view(np.int64).T],
            ["block", "high", "low"],
        )


def _lookup_shard_counts(probes: pa.Table, shard: pa.Table) -> pa.Table:
    counts = np.zeros(len(probes), np.int64)
    for row in shard.drop_columns(["shard", "copy"]).to_pylist():
        counts = CountTable(**row).counts(_extract_keys(probes))
    return (
        probes.select(["block", "high", "low"])
        .append_column("documents", [counts])
        .filter(counts > 0)
    )


def _drop_lines(
    texts: pa.Array, counts: Callable[[np.ndarray], np.ndarray], min_documents: int
) -> list[pa.Array]:
    encoded_texts = to_utf8_bytes(texts)
    keep_flags = iter(
        (
            counts(_hashes_to_keys([_hash_lines(text) for text in encoded_texts]))
            < min_documents
        ).tolist()
    )
    cleaned_texts = []
    line_counts = []
    dropped_counts = []
    for text, is_null in zip(encoded_texts, texts.is_null().to_pylist()):
        lines = text.split(b"\n")
        retained_lines = list(compress(lines, islice(keep_flags, len(lines))))
        cleaned_texts.append(None if is_null else b"\n".join(retained_lines))
        line_counts.append(len(lines))
        dropped_counts.append(len(lines) - len(retained_lines))
    return [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(line_counts),
        pa.array(dropped_counts),
    ]
