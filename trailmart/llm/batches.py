"""Vectorized text processing with NumPy on executors, in chunks of about one megabyte."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# 2^64 divided by the golden ratio: an odd multiplier that disperses nearby values (Fibonacci hashing).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values so that each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_lowercase_code_points(
    texts: pa.Array, char_filter: Callable[[str], bool], padding: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts and the start offset of each text.

    Characters that fail ``char_filter`` become zero. ``padding`` zeros are added before, between and after the texts.
    """
    decoded = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
    code_points = np.frombuffer(
        ("\0" * padding).join(["", *decoded, ""]).encode("utf-32-le"), np.int32
    )
    lowercase_lookup = np.bincount(code_points).astype(np.uint64)
    for code_point in np.flatnonzero(lowercase_lookup).tolist():
        lowercase_lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if char_filter(chr(code_point)) else 0
        )
    return (
        lowercase_lookup.take(code_points),
        np.cumsum([padding, *(len(text) + padding for text in decoded)])[:-1],
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices holding about ``chunk_bytes`` of ``column``, or one oversized value."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for start, stop in pairwise(
            find_run_bounds(np.cumsum(sizes) // chunk_bytes).tolist()
        ):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, capping batches at a few megabytes unless the session already sets a limit.

    Spark's default suits narrow rows: each task would hold several copies of a 64 MB batch off-heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    documents: DataFrame,
    keep_columns: Sequence[str],
    computed_ddl: str,
    func: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``text``, returning ``keep_columns`` and then the ``computed_ddl`` columns for each row.

    A computed column replaces a passthrough column of the same name. All other input columns are dropped.
    """
    computed_schema = StructType.fromDDL(computed_ddl)
    passthrough = [
        name for name in keep_columns if name.lower() not in computed_schema.names
    ]
    input_df = documents.select(*dict.fromkeys([*passthrough, "text"]))
    output_names = [*passthrough, *computed_schema.names]
    arrow_types = to_arrow_schema(computed_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes=chunk_bytes):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(func(chunk["text"]), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*chunk.select(passthrough).columns, *arrays], output_names
            )

    return map_batches(
        input_df,
        process_batches,
        StructType(
            [*input_df.schema.fields[: len(passthrough)], *computed_schema.fields]
        ),
    )
