"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and non-letter characters are treated as whitespace. Training counts the n-grams of all
labelled texts in Spark. Scoring multiplies each batch, a sparse matrix of n-grams, by the broadcast matrix of
log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trailmart.llm.batches import (
    GOLDEN_RATIO_64,
    iter_chunks,
    to_lowercase_code_points,
    map_batches,
    map_texts,
)

UNDETERMINED = "und"
LONGEST_NGRAM = 4
MAX_LANGUAGES = 2048

# The bucket count shrinks as the number of languages grows, capping the matrix at 32 MB.
_MAX_BUCKET_BITS = 18
_MAX_CELL_BITS = 23


class LanguageModel(NamedTuple):
    """``log_probabilities`` has a row per language and a column per bucket, all zero for unseen buckets."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated."""
    labelled = labelled.select("text", "lang").dropna()
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    bits = min(_MAX_BUCKET_BITS, _MAX_CELL_BITS - (len(doc_counts) - 1).bit_length())

    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams, list(doc_counts), bits),
        "cell int, ngrams bigint",
    )
    cells, totals = partial_counts.groupBy("cell").sum("ngrams").toArrow().columns
    counts = np.zeros((len(doc_counts), 1 << bits))
    counts.flat[cells.to_numpy()] = totals.to_numpy()
    seen_mask = counts.any(axis=0)
    probabilities = (counts + smoothing) / (
        counts.sum(axis=1, keepdims=True) + smoothing * max(1, seen_mask.sum())
    )
    return LanguageModel(
        list(doc_counts),
        np.log(list(doc_counts.values())),
        (np.log(probabilities) * seen_mask).astype(np.float32),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each ``text``, returning the ``keep`` columns, ``lang_pred`` and its posterior ``score``.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently, without truncation or
    deduplication. Nulls in ``keep`` pass through, other columns are ignored, and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    result_schema = "lang_pred string, score double"
    return map_texts(
        documents,
        keep,
        result_schema,
        lambda texts: _predict(LanguageModel(*broadcast_model.value), texts),
    )


def _iter_ngram_buckets(code_points: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """For each n, yield the n-gram hash bucket at every position. N-grams that start between words go to bucket 0."""
    position_count = len(code_points) - LONGEST_NGRAM + 1
    in_word = (code_points[:position_count] | code_points[1 : position_count + 1]) != 0
    hashes = np.ones(position_count, np.uint64)
    for offset in range(LONGEST_NGRAM):
        hashes += code_points[offset : offset + position_count]
        hashes *= GOLDEN_RATIO_64
        yield (hashes >> (64 - bits)).view(np.int64) * in_word


def _count_ngrams(
    languages: list[str], bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 1 << bits), np.int64)
    for chunk in iter_chunks(batches):
        for language in chunk["lang"].unique().to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            code_points, _ = to_lowercase_code_points(texts, str.isalpha, LONGEST_NGRAM)
            for buckets in _iter_ngram_buckets(code_points, bits):
                counts[languages.index(language)] += np.bincount(
                    buckets, minlength=1 << bits
                )
    counts[:, 0] = 0
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells.astype(np.int32), "ngrams": counts.ravel()[cells]}
    )


def _predict(model: LanguageModel, texts: pa.Array) -> list:
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    code_points, text_starts = to_lowercase_code_points(
        texts, str.isalpha, LONGEST_NGRAM
    )
    # Each text's row in the sparse matrix starts at the separator before its first word.
    row_starts = text_starts - 1
    log_scores = np.repeat(model.log_priors[:, None], len(texts), axis=1)
    for buckets in _iter_ngram_buckets(
        code_points, model.log_probabilities.shape[1].bit_length() - 1
    ):
        for language_scores, log_probabilities in zip(
            log_scores, model.log_probabilities
        ):
            language_scores += np.add.reduceat(
                log_probabilities.take(buckets), row_starts
            )

    has_letter = np.maximum.reduceat(code_points, row_starts) > 0
    posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
    predicted_idx = np.where(
        has_letter, log_scores.argmax(axis=0), len(model.languages)
    )
    return [
        pa.array([*model.languages, UNDETERMINED]).take(predicted_idx),
        posterior * has_letter,
    ]
