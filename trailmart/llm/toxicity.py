"""Toxic span detection with a linear-chain conditional random field (CRF), and document scoring from its marginals.

The CRF is trained on token labels, taken from span annotations when available. With only document-level labels,
``weak_labels`` infers the token labels first. In both cases the training sample is bounded, while inference tags
every token of every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, length, xxhash64

from trailmart.llm.batches import iter_chunks, map_texts, find_run_bounds
from trailmart.llm.crf import LinearChainCRF, fit_crf, compute_marginals
from trailmart.llm.weak_labels import label_toxic_tokens
from trailmart.llm.word_features import TokenFeatures, split_words
from trailmart.storage.scratch import materialize

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_CHARS = 6_000_000

_REGULARIZATION = 0.1
_TRAINING_STEPS = 20

# Marginals below this are excluded from the sum, so many tiny probabilities cannot flag a long clean text as toxic.
_MIN_EVIDENCE = 0.2
_CANDIDATE_THRESHOLDS = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0)


class ToxicityModel(NamedTuple):
    """The CRF tagger and its threshold (``borderline``): the expected toxic token count that scores 0.5."""

    chain: LinearChainCRF
    borderline: float = 0.5


def fit_from_spans(
    annotated: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> ToxicityModel:
    """Train on ``text`` and its toxic ``spans``, an array of zero-based (``start``, ``stop``) code point offsets.

    The sample is limited to ``max_documents`` distinct, untruncated texts and ``max_chars`` characters. Texts
    without spans are treated as clean. Rows with null text or null spans are dropped.
    """
    sample = _sample_documents(
        annotated.select("text", "spans").dropna(), max_documents, max_chars
    )
    tokens = _tokenize_sample(sample)
    tags = np.zeros(len(tokens.text), bool)
    bounds = np.searchsorted(tokens.text, np.arange(len(sample) + 1))
    for doc_slice, spans in zip(
        map(slice, bounds, bounds[1:]), sample["spans"].to_pylist()
    ):
        for span in filter(None, spans):
            tags[doc_slice] |= (tokens.start[doc_slice] < (span["stop"] or 0)) & (
                tokens.stop[doc_slice] > (span["start"] or 0)
            )
    return ToxicityModel(
        fit_crf(tokens.slots, tokens.opens, tags, _REGULARIZATION, _TRAINING_STEPS)
    )


def fit_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> ToxicityModel:
    """Train on documents (``doc_id``, ``text``) with document-level 0/1 ``labels`` (``doc_id``, ``toxic``).

    The sample is limited to ``max_documents`` distinct, untruncated texts and ``max_chars`` characters, half per
    class. Null ids, texts and labels are dropped, and an id with conflicting labels counts as toxic. The model
    detects nothing unless both classes have examples.
    """
    doc_labels = labels.groupBy("doc_id").agg(expr("max(int(toxic)) AS toxic"))
    clean_ids, toxic_ids = (
        doc_labels.filter(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents // 2)
        for label in (0, 1)
    )
    labelled = materialize(
        documents.select("doc_id", "text").join(
            broadcast(clean_ids.union(toxic_ids)), "doc_id"
        )
    )
    class_dfs = (
        labelled.filter(f"toxic = {label} AND text IS NOT NULL") for label in (0, 1)
    )
    sample = pa.concat_tables(
        _sample_documents(df, max_documents // 2, max_chars // 2) for df in class_dfs
    )
    return _fit_weakly_supervised(
        _tokenize_sample(sample), sample["toxic"].to_numpy() == 1
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_columns``, a ``score`` from 0 to 1 and the toxic ``spans`` for each row's full ``text``.

    The score is ``1 - 0.5 ** (n / model.borderline)``, where ``n`` is the expected toxic token count derived from
    the marginals. A span is a run of tokens with marginals of at least 0.5, given as ``start`` and ``stop`` code
    point offsets and its maximum ``probability``.

    Null texts and texts without words score 0 and have no spans. Length alone never raises a score. Rows are scored
    independently, so duplicates get the same score. Nulls in ``keep_columns`` pass through, other columns are
    ignored, and empty input gives empty output. The model has a fixed size of 16 MB and is broadcast.
    """
    broadcast_crf = documents.sparkSession.sparkContext.broadcast(tuple(model.chain))
    threshold = model.borderline
    schema = "score double, spans array<struct<start: bigint, stop: bigint, probability: double>>"
    return map_texts(
        documents,
        keep_columns,
        schema,
        lambda texts: _score_texts(
            LinearChainCRF(*broadcast_crf.value), threshold, texts
        ),
    )


def _fit_weakly_supervised(
    tokens: TokenFeatures, is_toxic: np.ndarray
) -> ToxicityModel:
    tags = label_toxic_tokens(tokens, is_toxic)
    # Skip toxic texts with no token labelled toxic: their toxic words would become negative examples.
    text_mask = (
        np.bincount(tokens.text[tags], minlength=len(is_toxic)) > 0
    ) | ~is_toxic
    token_mask = text_mask[tokens.text]
    crf = fit_crf(
        tokens.slots[:, token_mask],
        tokens.opens[token_mask],
        tags[token_mask],
        _REGULARIZATION,
        _TRAINING_STEPS,
    )
    if not tags.any():
        return ToxicityModel(crf, np.inf)
    _, expected_counts = _predict_marginals(crf, tokens, len(is_toxic))
    errors = np.array(
        [
            np.sum((expected_counts >= threshold) != is_toxic)
            for threshold in _CANDIDATE_THRESHOLDS
        ]
    )
    # Break ties with the middle threshold, which leaves the widest margin for unseen texts of both classes.
    best_indices = np.flatnonzero(errors == errors.min())
    return ToxicityModel(
        crf, _CANDIDATE_THRESHOLDS[best_indices[len(best_indices) // 2]]
    )


def _predict_marginals(
    crf: LinearChainCRF, tokens: TokenFeatures, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal probability and each text's expected toxic token count."""
    is_text_start = tokens.opens
    marginals, _ = compute_marginals(crf, tokens.slots, is_text_start)
    meets_cutoff = marginals >= _MIN_EVIDENCE
    max_marginals = np.zeros(text_count)
    max_marginals[tokens.text[is_text_start]] = np.maximum.reduceat(
        marginals, np.flatnonzero(is_text_start)
    )
    return marginals, np.maximum(
        np.bincount(tokens.text[meets_cutoff], marginals[meets_cutoff], text_count),
        max_marginals,
    )


def _score_texts(crf: LinearChainCRF, threshold: float, texts: pa.Array) -> list:
    tokens = split_words(texts)
    marginals, expected_counts = _predict_marginals(crf, tokens, len(texts))
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    bounds = find_run_bounds(
        toxic_indices - np.arange(len(toxic_indices)) + tokens.text[toxic_indices]
    )
    first = toxic_indices[bounds[:-1]]
    last = toxic_indices[bounds[1:] - 1]
    fields = [
        tokens.start[first],
        tokens.stop[last],
        np.maximum.reduceat(marginals[toxic_indices], bounds[:-1]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "stop", "probability"])
    list_offsets = np.searchsorted(
        tokens.text[first], np.arange(len(texts) + 1)
    ).astype(np.int32)
    return [
        1 - 0.5 ** (expected_counts / threshold),
        pa.ListArray.from_arrays(list_offsets, spans),
    ]


def _sample_documents(df: DataFrame, max_documents: int, max_chars: int) -> pa.Table:
    """Sample distinct texts deterministically in hash order, within the document and character limits."""
    df = df.withColumn("draw", xxhash64("text"))
    hash_literals = []
    for text_hash, char_count in (
        df.select("draw", length("text"))
        .distinct()
        .orderBy("draw")
        .limit(max_documents)
        .collect()
    ):
        if char_count <= max_chars:
            hash_literals.append(f"{text_hash}L")
            max_chars -= char_count
    sampled = df.filter(f"draw IN ({', '.join(hash_literals) or 'NULL'})")
    return sampled.dropDuplicates(["draw"]).toArrow().sort_by("draw")


def _tokenize_sample(sample: pa.Table) -> TokenFeatures:
    token_chunks = [split_words(pa.array([], pa.string()))]
    text_offset = 0
    for chunk in iter_chunks(sample.to_batches()):
        tokens = split_words(chunk["text"])
        token_chunks.append(tokens._replace(text=tokens.text + text_offset))
        text_offset += len(chunk)
    return TokenFeatures(
        *(np.concatenate(values, axis=-1) for values in zip(*token_chunks))
    )
