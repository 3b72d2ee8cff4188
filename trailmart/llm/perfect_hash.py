"""A count table indexed by a minimal perfect hash (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017).

Keys are 128-bit hashes, stored as rows of two uint64 halves. Each level of the hash is a bit array in which
collision-free keys set their bit; colliding keys move on to the next, smaller level. A key's slot is the rank of
its bit (the number of set bits before it), so n keys map exactly to slots 0 to n - 1, at about 3.3 bits per key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from trailmart.llm.batches import mix64

_LEVEL_BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash function. ``level_sizes`` are in bits, and ``bits`` holds the concatenated levels."""

    def __init__(self, level_sizes: Sequence[int], bits: bytes):
        self.level_sizes = list(level_sizes)
        self.bits = bits
        self._words = np.frombuffer(bits, "<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = 64 * (1 + _LEVEL_BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            list(map(len, levels)),
            b"".join(np.packbits(level, bitorder="little") for level in levels),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key that the hash was not built from maps to another key's slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _hash_positions(keys[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = (self._words[word] & mask) != 0
            slots[pending[found]] = (
                self._ones_before[word]
                + np.bitwise_count(self._words[word] & (mask - 1))
            )[found]
            pending = pending[~found]
            level_start = level_start + size
        return slots


class CountTable:
    """Stores a 32-bit count and a fingerprint per slot. The fingerprint (the key's second half) detects absent keys."""

    COLUMNS = (
        "level_sizes array<bigint>, bits binary, fingerprints binary, counts binary"
    )

    def __init__(
        self,
        level_sizes: Sequence[int],
        bits: bytes,
        fingerprints: bytes,
        counts: bytes,
    ):
        self._hash = PerfectHash(level_sizes, bits)
        self._fingerprints = np.frombuffer(fingerprints, "<u8")
        self._counts = np.frombuffer(counts, "<u4")

    @staticmethod
    def pack(keys: np.ndarray, counts: np.ndarray) -> dict:
        """Serialize distinct keys and their counts to a row matching ``COLUMNS``. Counts are capped at 2^32 - 1."""
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return {
            "level_sizes": perfect_hash.level_sizes,
            "bits": perfect_hash.bits,
            "fingerprints": keys[slot_order, 1].astype("<u8").tobytes(),
            "counts": np.minimum(counts[slot_order], 2**32 - 1).astype("<u4").tobytes(),
        }

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 if the key is not in the table."""
        slots = self._hash.slots(keys)
        matches = np.flatnonzero(slots >= 0)
        matches = matches[self._fingerprints[slots[matches]] == keys[matches, 1]]
        counts = np.zeros(len(keys), np.int64)
        counts[matches] = self._counts[slots[matches]]
        return counts


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)
