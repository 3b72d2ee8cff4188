"""Deduplication, ranking and aggregation helpers that reduce rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    expr,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
)

from trailmart.operators.joins import join_null_safe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_all``, but prepend a ``label_col`` column holding each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def nulls_last_key(order_by: Sequence[str], *extra_cols: str) -> Column:
    """Build a struct sort key that compares like ``ORDER BY ... NULLS LAST``, with ``extra_cols`` appended."""
    fields = [f"{column} IS NULL AS no_{column}, {column}" for column in order_by]
    return expr(f"struct({', '.join([*fields, *extra_cols])})")


def first_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate to the first row per key by ``order_by``, nulls last, breaking ties on the other columns."""
    other_cols = [
        column for column in df.columns if column != key and column not in order_by
    ]
    first_rows = df.groupBy(key).agg(
        F.min(nulls_last_key(order_by, *other_cols)).alias("least")
    )
    return first_rows.selectExpr(
        *(column if column == key else f"least.{column}" for column in df.columns)
    )


def latest_row_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Deduplicate to the row with the highest ``version_col`` per key."""
    return (
        df.groupBy(key)
        .agg(max_by(struct(*df.columns), version_col).alias("latest"))
        .select("latest.*")
    )


def top_n(
    df: DataFrame, measure: str, tie_breakers: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` rows with the highest ``measure``, with a leading ``rank`` column."""
    order_by = _ranking_order(measure, tie_breakers)
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    measure: str,
    tie_breakers: Sequence[str],
    n: int,
) -> DataFrame:
    """Like ``top_n``, but within each group. Every task limits its groups to ``n`` rows before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(*group_by).orderBy(*_ranking_order(measure, tie_breakers))
    )
    return df.select(rank.alias("rank"), "*").filter(f"rank <= {n}")


def with_total(
    df: DataFrame, group_by: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Add the group total of ``measure``, or the grand total if ungrouped, without moving a group to one task."""
    totals = df.groupBy(*group_by).agg(F.sum(measure).alias(output_col))
    return (
        join_null_safe(df, totals, group_by)
        if group_by
        else df.withColumn(output_col, totals.scalar())
    )


def with_share(
    df: DataFrame, group_by: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Add each row's fraction of its group total, or null if the total is zero."""
    return with_total(df, group_by, measure, output_col).withColumn(
        output_col, try_divide(measure, output_col)
    )


def _ranking_order(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    return [desc(measure), *map(asc_nulls_last, tie_breakers)]
