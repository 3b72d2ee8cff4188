"""Dashboard filter selections: a time range and lists of selected values.

The range is start-inclusive and end-exclusive. If one bound is missing, that end is open; if both are, the range
is the 24 hours ending with the mart's latest hour. Rows with a null hour never match. A missing or empty list
matches everything, and a list filter applies only to marts that have its column.

Independent lists cannot express "this browser on Mobile or that one on Desktop". For that, use ``combinations`` of
a browser and a device type: a row must match at least one pair, and null acts as a wildcard.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    exists,
    expr,
    lit,
    size,
    to_date,
    when,
)

from trailmart.functions.times import utc_literal
from trailmart.operators.joins import explode_date_ranges

# Maps each list filter in a selection to the mart column it applies to.
LIST_COLUMNS = {
    "browsers": "browser_name",
    "device_types": "device_type",
    "sources": "utm_source",
    "campaigns": "utm_campaign",
}
_COMBINATIONS_COLUMN = "combinations"


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filters, defaulting to the initial view. Naive datetimes are treated as UTC.

    ``picked`` maps columns to the drill-down values clicked in a chart, such as a page or a region.
    """

    time_from: datetime | None = None
    time_to: datetime | None = None
    browsers: Sequence[str] = ()
    device_types: Sequence[str] = ()
    sources: Sequence[str] = ()
    campaigns: Sequence[str] = ()
    combinations: Sequence[tuple[str | None, str | None]] = ()
    picked: Mapping[str, str | None] = field(default_factory=dict)

    def apply(self, mart_df: DataFrame) -> DataFrame:
        """Filter a mart by this selection, using plain predicates that can be pushed down to the scan."""
        filtered_df = mart_df
        if self.time_from is None and self.time_to is None:
            filtered_df = filtered_df.filter(
                col("hour") >= _default_start_time(mart_df)
            )
        if self.time_from is not None:
            filtered_df = filtered_df.filter(col("hour") >= utc_literal(self.time_from))
        if self.time_to is not None:
            filtered_df = filtered_df.filter(col("hour") < utc_literal(self.time_to))
        for name, column in _get_applicable_list_filters(mart_df).items():
            if selected_values := getattr(self, name):
                filtered_df = filtered_df.filter(col(column).isin(*selected_values))
        for column in self.picked.keys() & set(mart_df.columns):
            filtered_df = filtered_df.filter(
                col(column).eqNullSafe(self.picked[column])
            )
        if self.combinations:
            value_arrays = (
                lit(list(values)).cast("array<string>")
                for values in zip(*self.combinations)
            )
            filtered_df = _filter_by_combinations(
                filtered_df, zip_combinations(*value_arrays)
            )
        return filtered_df


def zip_combinations(browsers: Column | str, device_types: Column | str) -> Column:
    """Zip the browser and device type arrays into ``combinations``, padding a shorter or null array with nulls."""
    arrays = {"browser": browsers, "device": device_types}
    return arrays_zip(
        *(coalesce(array, F.array()).alias(name) for name, array in arrays.items())
    ).alias(_COMBINATIONS_COLUMN)


def apply_selections(mart_df: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the mart rows that match each row of ``selections``, labelled with its ``filter_id``.

    ``selections`` must have the time range columns; the list filters and ``combinations`` are optional.
    """
    list_filters = {
        name: column
        for name, column in _get_applicable_list_filters(mart_df).items()
        if name in selections.columns
    }
    has_combinations = _COMBINATIONS_COLUMN in selections.columns
    has_no_bounds = expr("time_from IS NULL AND time_to IS NULL")
    ranges = selections.select(
        "filter_id",
        when(has_no_bounds, _default_start_time(mart_df))
        .otherwise(col("time_from"))
        .alias("time_from"),
        "time_to",
        *list_filters,
        *([_COMBINATIONS_COLUMN] if has_combinations else []),
    )
    mart_with_day = mart_df.withColumn("day", to_date("hour"))
    daily_ranges = explode_date_ranges(
        ranges, to_date("time_from"), to_date("time_to"), mart_with_day.select("day")
    )
    filtered_df = mart_with_day.join(daily_ranges, "day").filter(
        "coalesce(hour >= time_from, true) AND coalesce(hour < time_to, true)"
    )
    for name, column in list_filters.items():
        filtered_df = filtered_df.filter(
            f"{name} IS NULL OR size({name}) = 0 OR array_contains({name}, {column})"
        )
    return (
        _filter_by_combinations(filtered_df, col(_COMBINATIONS_COLUMN))
        if has_combinations
        else filtered_df
    ).select("filter_id", *mart_df.columns)


def _filter_by_combinations(df: DataFrame, combinations: Column) -> DataFrame:
    def matches_combination(pair: Column) -> Column:
        browser_matches = pair["browser"].isNull() | (
            pair["browser"] == col("browser_name")
        )
        return browser_matches & (
            pair["device"].isNull() | (pair["device"] == col("device_type"))
        )

    if "browser_name" not in df.columns:
        return df
    return df.filter(
        (size(combinations) == 0) | exists(combinations, matches_combination)
    )


def _get_applicable_list_filters(mart_df: DataFrame) -> dict[str, str]:
    return {
        name: column
        for name, column in LIST_COLUMNS.items()
        if column in mart_df.columns
    }


def _default_start_time(mart_df: DataFrame) -> Column:
    return mart_df.selectExpr("max(hour) - interval 23 hours").scalar()
