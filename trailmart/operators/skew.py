"""Hot key detection and salted joins.

Adaptive query execution (AQE) misses two kinds of skew that are common here, so those joins are salted. It splits
a join partition only when both sides come directly from a shuffle, which excludes a table just aggregated to one
row per key. It also measures skew in bytes, and a million duplicate rows compress to almost nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from trailmart.operators.joins import (
    is_broadcastable,
    join_null_safe,
    bloom_filter_by_keys,
)
from trailmart.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.trailmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Any key outside the 10,000 most frequent holds less than 0.01% of the rows, and is treated as a regular key.
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 40
_SALTS_PER_PARTITION = 4
_MIN_SALTS_PER_HOT_KEY = 4


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column``, possibly including null, that have too many rows for one task.

    ``rows`` maps each key's hash to its estimated row count. The estimates only control partitioning, so an
    inaccurate one affects performance but never correctness.
    """

    column: str
    rows: Mapping[int, float]

    def __bool__(self) -> bool:
        return bool(self.rows)

    def __or__(self, other: HotKeys) -> HotKeys:
        all_keys = {**self.rows, **other.rows}
        return HotKeys(
            self.column,
            {key: self.rows.get(key, 0) + other.rows.get(key, 0) for key in all_keys},
        )

    def matches(self) -> Column:
        return expr(self._among(self.rows))

    def size(self) -> Column:
        """Return the estimated row count of each row's key, rounded up to a power of two, or 1 if it is not hot."""
        keys_by_size = defaultdict(list)
        for key, row_count in self.rows.items():
            keys_by_size[2 ** math.ceil(math.log2(row_count))].append(key)
        cases = " ".join(
            f"WHEN {self._among(keys)} THEN {size}L"
            for size, keys in keys_by_size.items()
        )
        return expr(
            f"CASE WHEN NOT {self._among(self.rows)} THEN 1L {cases} END"
            if self
            else "1L"
        )

    def salts(self, spark: SparkSession) -> Column:
        """Return the salt count for each row's key: proportional to its size, capped at a few per partition."""
        num_salts = ceil(
            self.size()
            * _MIN_SALTS_PER_HOT_KEY
            / max(get_hot_key_threshold(spark), _MIN_SALTS_PER_HOT_KEY)
        )
        return least(
            num_salts, lit(_SALTS_PER_PARTITION * get_shuffle_partitions(spark))
        ).cast("int")

    def _among(self, key_hashes: Iterable[int]) -> str:
        return f"xxhash64({self.column}) IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, column: str, weight: Column | None = None) -> HotKeys:
    """Estimate the hot keys from a sample of one column. ``df`` should be cheap to scan.

    If ``weight`` (the number of rows that each row represents) is given, all rows are counted without sampling.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    if weight is None:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        df = df.select(column).sample(fraction, seed=0)
        weight = lit(1 / fraction)
    key_counts = df.groupBy(xxhash64(column)).agg(F.sum(weight).alias("size"))
    return HotKeys(
        column,
        dict(
            key_counts.filter(f"size >= {threshold}")
            .orderBy(desc("size"))
            .take(MAX_HOT_KEYS)
        ),
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Inner or left join on ``hot_keys.column`` to a dimension table with few rows per key.

    Fact rows with a hot key are salted across many tasks, and only that key's dimension rows are replicated. The
    salt is a hash of the source partition and the ``spread_by`` columns (all columns by default), so a retried
    task sends every row to the same partition.
    """
    join_keys = [hot_keys.column]
    if hot_keys:
        facts, dimension = _add_join_salt(
            facts,
            dimension,
            hot_keys,
            facts.columns if spread_by is None else spread_by,
            "salt",
        )
        join_keys.append("salt")
    joined = (
        join_null_safe(facts, dimension, join_keys, how)
        if nulls_match
        else facts.join(dimension, join_keys, how)
    )
    return joined.drop("salt")


def lookup_join_stored(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` against a materialized table. A small table is broadcast, skipping hot key detection."""
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), key, how)
    return lookup_join(facts, dimension, find_hot_keys(facts, key), how)


def lookup_join_prefiltered(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys: HotKeys,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a highly selective inner ``lookup_join`` against a materialized table, shuffling few unmatched facts."""
    if is_broadcastable(dimension):
        return lookup_join(
            facts,
            broadcast(dimension),
            HotKeys(hot_keys.column, {}),
            nulls_match=nulls_match,
        )
    return lookup_join(
        bloom_filter_by_keys(facts, dimension.select(hot_keys.column)),
        dimension,
        hot_keys,
        nulls_match=nulls_match,
    )


def skew_join(
    left: DataFrame, right: DataFrame, left_hot_keys: HotKeys, right_hot_keys: HotKeys
) -> DataFrame:
    """Inner join two tables that may both be skewed. A key that is hot on both sides is salted in two dimensions."""
    if not right_hot_keys:
        return lookup_join(left, right, left_hot_keys)
    left_columns = left.columns
    right_columns = right.columns
    left, right = _add_join_salt(left, right, left_hot_keys, left_columns, "left_salt")
    right, left = _add_join_salt(
        right, left, right_hot_keys, right_columns, "right_salt"
    )
    return left.join(right, [left_hot_keys.column, "left_salt", "right_salt"]).drop(
        "left_salt", "right_salt"
    )


def salt_duplicate_rows(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add a ``bundle`` salt column so that even identical rows of a hot key can be distributed across tasks."""
    unsalted_df = df.withColumn("bundle", lit(0))
    if not hot_keys:
        return unsalted_df
    rows_per_salt = max(
        1, get_hot_key_threshold(df.sparkSession) // _MIN_SALTS_PER_HOT_KEY
    )
    salted_df = (
        df.filter(hot_keys.matches())
        .groupBy(*df.columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(0, (count - 1) DIV {rows_per_salt})) AS bundle"
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *unsalted_df.columns)
        .selectExpr(
            "*",
            f"explode(sequence(1, least({rows_per_salt}, count - bundle * {rows_per_salt})))",
        )
    )
    return unsalted_df.filter(~hot_keys.matches()).union(
        salted_df.select(*unsalted_df.columns)
    )


def _add_join_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot_keys: HotKeys,
    hash_cols: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    num_salts = hot_keys.salts(skewed_df.sparkSession)
    salt = when(
        num_salts > 1, pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
    ).otherwise(0)
    return skewed_df.withColumn(salt_col, salt), replicated_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
