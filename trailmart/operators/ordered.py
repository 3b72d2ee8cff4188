"""Skew-safe window functions that never process all rows of a hot key in a single task.

Regular keys use a standard window. Hot-key rows are range-partitioned into slices by their full sort order,
so slices stay balanced even when timestamps are identical. The window is evaluated per slice, and a few rows
per slice then propagate the result across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from trailmart.operators.joins import join_null_safe
from trailmart.operators.skew import find_hot_keys
from trailmart.storage.scratch import materialize

Order = Sequence[str | Column]


def with_lag_lead(
    df: DataFrame, key: str, order_by: Order, value_col: str, offsets: Mapping[str, int]
) -> DataFrame:
    """Add a column per entry in ``offsets`` with the lead (or lag, if the offset is negative) of ``value_col``.

    ``order_by`` must have no ties within a key.
    """

    def build_offset_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(value_col, offset).over(window)
            for name, offset in offsets.items()
        }

    key_window = Window.partitionBy(key).orderBy(*order_by)
    regular_df, hot_df = _range_partition_hot_keys(df, key, order_by)
    result = regular_df.withColumns(build_offset_cols(key_window))
    if hot_df is None:
        return result

    slice_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    max_offset = max(map(abs, offsets.values()))

    def is_near_boundary(distance: int) -> Column:
        return (
            lag("slice", distance).over(slice_window).isNull()
            | lead("slice", distance).over(slice_window).isNull()
        )

    per_slice_df = hot_df.withColumns(
        {
            **build_offset_cols(slice_window),
            "edge": is_near_boundary(max_offset),
            "margin": is_near_boundary(2 * max_offset),
        }
    )
    boundary_df = (
        per_slice_df.filter("margin")
        .withColumns(build_offset_cols(key_window))
        .filter("edge")
    )
    return result.unionByName(
        per_slice_df.filter("NOT edge")
        .unionByName(boundary_df)
        .drop("slice", "edge", "margin")
    )


def with_running_sums(
    df: DataFrame, key: str, order_by: Order, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry in ``sums`` with the running total of its non-null amounts, including the current row.

    Rows that tie on ``order_by`` are accumulated one at a time.
    """

    def build_running_sums(*partition_by: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(amount).over(window) for name, amount in sums.items()}

    regular_df, hot_df = _range_partition_hot_keys(df, key, order_by)
    result = regular_df.withColumns(build_running_sums(key))
    if hot_df is None:
        return result

    preceding_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"carried_{name}" for name in sums}
    slice_offsets = (
        hot_df.groupBy(key, "slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in sums.items()))
        .select(
            key,
            "slice",
            *(
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in sums
            ),
        )
    )
    # Safe to broadcast: there are fewer offset rows than shuffle partitions plus hot keys.
    per_slice_df = join_null_safe(
        hot_df.withColumns(build_running_sums(key, "slice")),
        broadcast(slice_offsets),
        [key, "slice"],
    )
    totals = {name: expr(f"{name} + coalesce({offset_cols[name]}, 0)") for name in sums}
    return result.unionByName(
        per_slice_df.withColumns(totals).drop("slice", *offset_cols.values())
    )


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global, 1-based row number ordered by ``order_by``."""
    numbered = with_running_sums(
        df.withColumn("everything", lit(0)),
        "everything",
        order_by,
        {output_col: lit(1)},
    )
    return numbered.drop("everything")


def _range_partition_hot_keys(
    df: DataFrame, key: str, order_by: Order
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows and hot-key rows, if any, with a ``slice`` number that increases with ``order_by``."""
    df = materialize(df)
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df, None
    hot_df = (
        df.filter(hot_keys.matches())
        .withColumn("tie_break", monotonically_increasing_id())
        .repartitionByRange(key, *order_by, "tie_break")
        .select(*df.columns, spark_partition_id().alias("slice"))
    )
    # Range bounds are sampled, so materialize the slices to keep them consistent across reads.
    return df.filter(~hot_keys.matches()), materialize(hot_df)
