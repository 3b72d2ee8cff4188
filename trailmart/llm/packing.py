"""Pack documents into training windows using deficit round-robin (Shreedhar and Varghese, SIGCOMM 1995).

Each source is a queue of tokens. In each round it is credited a quantum (its target share of one window), emits
as many whole tokens as its credit allows and carries the fraction over as its deficit. Emitted tokens fill the
windows sequentially, so deficits carry across windows and only the last window is padded.

After r rounds a source has emitted floor(r * quantum) tokens. A partition that starts at round r can therefore
derive its initial deficits without waiting for earlier partitions, so all rounds are computed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trailmart.llm.batches import iter_chunks, map_batches
from trailmart.llm.tokens import tokenize
from trailmart.operators.skew import lookup_join_stored
from trailmart.session import get_shuffle_partitions
from trailmart.storage.scratch import materialize

MIN_TURN_TOKENS = 16
_SLICES_PER_PARTITION = 8


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Split documents (``doc_id``, ``text``, ``source``) into pieces that fill windows with the target source mix.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, the piece's ``start`` in the document, its
    ``length``, its ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian uint32
    values. Each document ends with ``end_id``. See ``plan_windows`` for ``weights``.

    Null or empty text yields only ``end_id``, and long text spans multiple windows. A null source is treated as
    its own source. Rows are not deduplicated, and document ids may be null or repeated. Other columns are
    ignored, and empty input gives empty output. The result does not depend on how the input is partitioned.
    """
    tokens, id_type = tokenize(documents, tokenizer_file, end_id, ["doc_id", "source"])
    key_cols = {"row": monotonically_increasing_id(), "draw": xxhash64("doc_id", "ids")}
    tokens = materialize(tokens.withColumns(key_cols))
    plan = plan_windows(
        tokens.select("row", "source", "draw", "doc_tokens"), window, weights
    )
    splits = plan.groupBy("row").agg(
        collect_list(struct("start", "length", "sequence_id", "offset")).alias("cuts")
    )
    # Use a shuffle hash join to stream the token rows; a sort-merge join would have to sort them.
    planned = tokens.join(splits.hint("shuffle_hash"), "row").select(
        "doc_id", "source", "doc_tokens", "cuts", "ids"
    )
    schema = planned.selectExpr(
        "doc_id", "source", "doc_tokens", "inline(cuts)", "ids"
    ).schema
    return map_batches(planned, partial(_slice_pieces, id_type), schema)


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``window``, ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids_sql = "aggregate(pieces, X'', (ids, piece) -> ids || piece.ids)"
    pad_sql = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({window} - n_tokens)))"
    return sequences.selectExpr(
        "sequence_id",
        f"{ids_sql} || {pad_sql} AS ids",
        "n_tokens",
        "pieces.offset AS offsets",
    )


def plan_windows(
    documents: DataFrame,
    window: int,
    weights: Mapping[str | None, float] | None = None,
    min_turn: int = MIN_TURN_TOKENS,
) -> DataFrame:
    """Assign materialized documents (unique ``row``, ``source``, ``doc_tokens``, ``draw``) to windows.

    Each source's queue is ordered by the hash column ``draw``. Returns one row per piece: ``row``, ``start``,
    ``length``, ``sequence_id`` and ``offset``.

    Without ``weights`` the target mix is each source's share of all tokens, which holds through the last window.
    With ``weights``, an exhausted source's share is redistributed to the others, and unweighted sources come after
    all weighted ones. A source whose quantum is under ``min_turn`` tokens accumulates credit over several rounds
    to avoid fragmentation; the turns of such sources are staggered across rounds.
    """
    if (
        window < 1
        or min_turn < 1
        or any(weight <= 0 for weight in (weights or {}).values())
    ):
        raise ValueError("window, min_turn and all weights must be positive")
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(documents.sparkSession)
    documents = documents.withColumn("queue", expr("coalesce('=' || source, '')"))
    schedule, num_rounds = _build_queue_schedule(documents, window, weights, min_turn)

    hash_slice = shiftright("draw", 64 - num_slices.bit_length())
    queued = _with_exclusive_prefix_sum(
        documents, ["queue"], hash_slice, ["draw", "row"], "doc_tokens", "queued_before"
    )
    turns = materialize(_explode_turns(lookup_join_stored(queued, schedule, "queue")))

    round_slice = expr(f"round DIV {1 + num_rounds // num_slices}")
    emitted = _with_exclusive_prefix_sum(
        turns, [], round_slice, ["round", "queue", "place"], "length", "sent_before"
    )
    start = f"greatest(sent_before, sequence_id * {window})"
    stop = "sent_before + length"
    windows_sql = f"explode(sequence(sent_before DIV {window}, ({stop} - 1) DIV {window})) AS sequence_id"
    return emitted.selectExpr("*", windows_sql).selectExpr(
        "row",
        f"start + {start} - sent_before AS start",
        f"least({stop}, (sequence_id + 1) * {window}) - {start} AS length",
        "sequence_id",
        f"{start} % {window} AS offset",
    )


def _build_queue_schedule(
    documents: DataFrame,
    window: int,
    weights: Mapping[str | None, float] | None,
    min_turn: int,
) -> tuple[DataFrame, int]:
    """Return each queue's ``first_round``, ``wait`` between turns and ``credit`` per turn, plus the round count."""
    weight_cases = (
        when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in (weights or {}).items()
    )
    sources = materialize(
        documents.groupBy("queue", "source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumn("weight", coalesce(*weight_cases, lit(None).cast("double")))
        .selectExpr(
            "queue",
            "tokens",
            "weight IS NOT NULL AS weighted",
            "coalesce(weight, tokens) AS weight",
        )
    )
    phases = sources.groupBy("weighted").agg(
        F.sum("weight"), F.max(F.col("tokens") / F.col("weight"))
    )
    quantum = lit(1.0)
    phase_start = lit(0)
    num_rounds = 0
    for is_weighted, total_weight, max_tokens_per_weight in sorted(
        phases.collect(), reverse=True
    ):
        in_phase = F.col("weighted") == is_weighted
        quantum = when(in_phase, F.col("weight") * window / total_weight).otherwise(
            quantum
        )
        phase_start = when(in_phase, num_rounds).otherwise(phase_start)
        num_rounds += math.ceil(max_tokens_per_weight * total_weight / window)

    turn_interval = ceil(min_turn / quantum)
    # Cap the start delay so that a queue finishes no later than it would with a turn in every round.
    max_delay = (ceil(F.col("tokens") / quantum) - 1) % turn_interval
    first_round = phase_start + pmod(xxhash64("queue"), max_delay + 1)
    schedule = {
        "first_round": first_round,
        "wait": turn_interval,
        "credit": turn_interval * quantum,
    }
    return (
        sources.select(
            "queue", *(value.alias(name) for name, value in schedule.items())
        ),
        num_rounds,
    )


def _explode_turns(queued: DataFrame) -> DataFrame:
    """Return one row per document and turn in which it emits tokens, with their queue offset as ``place``."""
    stop = "queued_before + doc_tokens"
    return (
        queued.selectExpr(
            "*",
            f"explode(sequence(floor(queued_before / credit), ceil(({stop}) / credit))) AS turn",
        )
        .selectExpr("*", "greatest(floor(turn * credit), queued_before) AS place")
        .selectExpr(
            "row",
            "queue",
            "place",
            "first_round + turn * wait AS round",
            "place - queued_before AS start",
            f"least(floor((turn + 1) * credit), {stop}) - place AS length",
        )
        .filter("length > 0")
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    slice_id: Column,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group.

    Each group is summed slice by slice, so only its slice totals are shuffled to a single task.
    """

    def prefix_sum(partition_cols: Sequence[str], *order_cols: str) -> Column:
        frame = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(frame) - F.col(value_col)

    df = df.withColumn("slice", slice_id)
    keys = [*group_by, "slice"]
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(*keys, prefix_sum(group_by, "slice").alias("carried"))
    return (
        df.join(offsets, keys)
        .withColumn(output_col, F.col("carried") + prefix_sum(keys, *order_by))
        .drop("slice", "carried")
    )


def _slice_pieces(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "ids"):
        doc_indices, splits = (
            pc.list_parent_indices(chunk["cuts"]),
            chunk["cuts"].flatten(),
        )
        uint32_ids = [
            np.frombuffer(ids, id_type).astype("<u4").tobytes()
            for ids in chunk["ids"].to_pylist()
        ]
        spans = zip(
            *(
                col.to_numpy().tolist()
                for col in (doc_indices, splits.field("start"), splits.field("length"))
            )
        )
        ids = pa.array(
            [
                uint32_ids[i][4 * start : 4 * (start + length)]
                for i, start, length in spans
            ],
            pa.binary(),
        )
        documents = chunk.drop_columns(["cuts", "ids"]).take(doc_indices)
        names = [*documents.schema.names, *splits.type.names, "ids"]
        yield pa.record_batch([*documents.columns, *splits.flatten(), ids], names)
