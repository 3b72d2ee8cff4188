"""Null-safe joins, date range joins, and broadcast or Bloom-filtered joins of a small batch with a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    explode,
    expr,
    isnotnull,
)

from trailmart.storage.scratch import materialize

# Maximum number of rows (two longs each) in the Bloom filter, regardless of the key count.
BLOOM_WORDS = 1 << 22
# A filter sized for its key count has a false positive rate below 1%.
_MIN_BLOOM_WORDS = 1 << 16
_KEYS_PER_BLOOM_WORD = 4

BROADCAST_BYTES_SETTING = "spark.trailmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 << 20


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether a table read directly from files has an on-disk size within the broadcast threshold."""
    threshold_bytes = int(
        materialized_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return (
        int(
            str(
                materialized_df._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        <= threshold_bytes
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it passes ``is_broadcastable``; otherwise return it as is."""
    return (
        broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but a null key matches a null key."""
    right_aliases = {key: f"other_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def bloom_filter(
    df: DataFrame, keys_df: DataFrame, *columns: str, words: int = BLOOM_WORDS
) -> DataFrame:
    """Drop most rows whose ``columns`` have no match in ``keys_df``, without shuffling ``df``.

    ``words`` is the Bloom filter size and must be a power of two. There are no false negatives, but the false
    positive rate rises as ``keys_df`` grows beyond several keys per word. An exact join must follow.
    """
    return _join_bloom(df, keys_df, columns, words, "left_semi")


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply ``bloom_filter`` sized to fit ``keys_df``, which should be materialized so that it is cheap to count."""
    return bloom_filter(
        df, keys_df, *keys_df.columns, words=_bloom_size_in_words(keys_df)
    )


def flag_bloom_matches(df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Flag the rows that ``bloom_filter_by_keys`` would keep, so that one scan can probe several filters."""
    joined = _join_bloom(
        df, keys_df, keys_df.columns, _bloom_size_in_words(keys_df), "left"
    )
    return joined.select(*df.columns, isnotnull("bloom_word").alias(name))


def explode_date_ranges(
    ranges: DataFrame, first: Column, last: Column, days: DataFrame
) -> DataFrame:
    """Explode each range into one row per covered date in ``days`` (one date column); a null bound is open-ended.

    Joining on the date turns a range join into an equi-join. The set of dates is bounded by the calendar,
    and even a range spanning centuries yields only the dates that have data.
    """
    (date_col,) = days.columns
    calendar = days.agg(collect_set(date_col)).scalar()
    dates_in_range = F.filter(
        "calendar", lambda day: day.between(coalesce(first, day), coalesce(last, day))
    )
    return (
        ranges.withColumn("calendar", calendar)
        .withColumn(date_col, explode(dates_in_range))
        .drop("calendar")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run an exact, null-safe semi join on all columns of materialized ``keys_df``, shuffling few unmatched rows."""
    if is_broadcastable(keys_df):
        return join_null_safe(df, broadcast(keys_df), keys_df.columns, "left_semi")
    return join_null_safe(
        bloom_filter_by_keys(df, keys_df), keys_df, keys_df.columns, "left_semi"
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows that ``semi_join`` drops. Nearly all avoid a shuffle and keep their order.

    Rows rejected by a Bloom filter of the keys cannot match, so they are kept. For the rest, only the key columns
    are shuffled, to find the false positives.
    """
    columns = keys_df.columns
    if is_broadcastable(keys_df):
        return join_null_safe(df, broadcast(keys_df), columns, "left_anti")
    words = _bloom_size_in_words(keys_df)
    candidate_keys = bloom_filter(
        df.select(*columns), keys_df, *columns, words=words
    ).distinct()
    false_positives = materialize(
        join_null_safe(candidate_keys, keys_df, columns, "left_anti")
    )
    return _join_bloom(df, keys_df, columns, words, "left_anti").unionByName(
        semi_join(df, false_positives)
    )


def _join_bloom(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str], words: int, how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(columns)})"
    word_index = f"({key_hash} & {words - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom = keys_df.groupBy(expr(f"{word_index} AS bloom_word")).agg(
        expr(f"bit_or({bitmask}) AS bloom_bits")
    )
    return df.join(
        broadcast(bloom),
        expr(f"{word_index} = bloom_word AND (({bitmask}) & ~bloom_bits) = 0"),
        how,
    )


def _bloom_size_in_words(keys_df: DataFrame) -> int:
    required_words = 1 << (keys_df.count() // _KEYS_PER_BLOOM_WORD).bit_length()
    return min(max(required_words, _MIN_BLOOM_WORDS), BLOOM_WORDS)
