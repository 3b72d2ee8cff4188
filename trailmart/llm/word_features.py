"""Tokenization and feature hashing for the toxicity tagger."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailmart.llm.batches import (
    GOLDEN_RATIO_64,
    to_lowercase_code_points,
    mix64,
    find_run_bounds,
)
from trailmart.llm.crf import FEATURE_BITS

_PREFIX_LENGTHS = (4, 5, 6)
_SUFFIX_LENGTH = 6
_HASH_BITS = 31


class TokenFeatures(NamedTuple):
    """Alphanumeric tokens, each with its text index, code point offsets within that text and feature hashes."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    features: np.ndarray

    @property
    def opens(self) -> np.ndarray:
        return np.diff(self.text, prepend=-1) != 0

    @property
    def slots(self) -> np.ndarray:
        """CRF weight indices. A collision in one of five is harmless here, but weak labelling needs the full hashes."""
        return self.features >> (_HASH_BITS - FEATURE_BITS)


def split_words(texts: pa.Array) -> TokenFeatures:
    """Tokenize texts and hash each lowercased word, its prefixes and its suffix into features."""
    code_points, text_starts = to_lowercase_code_points(texts, str.isalnum)
    bounds = find_run_bounds(code_points != 0)[1:-1]
    start = bounds[::2].copy()
    stop = bounds[1::2].copy()

    # A substring's polynomial hash is the difference of two prefix sums, divided by the power at its start offset.
    prefix_sums = np.cumsum(
        code_points * np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(code_points)))
    )
    inverse_powers = np.cumprod(
        np.broadcast_to(
            np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64)), len(code_points)
        )
    )
    prefix_spans = [
        (start, np.minimum(start + length, stop)) for length in _PREFIX_LENGTHS
    ]
    spans = [
        (start, stop),
        *prefix_spans,
        (np.maximum(stop - _SUFFIX_LENGTH, start), stop),
    ]
    features = [
        mix64(
            (prefix_sums.take(end - 1) - prefix_sums.take(begin - 1))
            * inverse_powers.take(begin)
            + feature_index
        )
        for feature_index, (begin, end) in enumerate(spans)
    ]
    text_ids = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(start, text_starts), append=len(start)),
    )
    text_offsets = text_starts[text_ids]
    return TokenFeatures(
        text_ids,
        start - text_offsets,
        stop - text_offsets,
        (np.stack(features) >> (64 - _HASH_BITS)).astype(np.int32),
    )
