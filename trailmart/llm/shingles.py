"""Word shingle sets for measuring text similarity."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trailmart.llm.batches import to_utf8_bytes, mix64, find_run_bounds


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``width`` words yields
    a single shingle of all its words. Null or blank text yields none.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )
    encoded = words.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(encoded.dictionary)), np.uint64
    )
    hashes = hashes.take(encoded.indices.to_numpy())
    shingles = _hash_ngrams(hashes, width)

    shingle_sets = []
    for start, stop in pairwise(
        [0, *np.cumsum(words.value_lengths().fill_null(0).to_numpy()).tolist()]
    ):
        if stop - start >= width:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(sorted_shingles[find_run_bounds(sorted_shingles)[:-1]])
        else:
            shingle_sets.append(_hash_ngrams(hashes[start:stop], max(1, stop - start)))
    return shingle_sets


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    num_ngrams = max(0, len(hashes) - width + 1)
    combined = hashes[:num_ngrams]
    for offset in range(1, width):
        combined = mix64(combined) + hashes[offset : offset + num_ngrams]
    return combined
