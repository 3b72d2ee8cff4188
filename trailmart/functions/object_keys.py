"""Column expressions that extract metadata from bucket object keys and zip member names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from trailmart.functions.times import parse_strict_date
from trailmart.schemas import RAW_TABLES


def _extract_date_parts(column: str) -> list[str]:
    """Return SQL expressions for the last year=, month= and day= partition values, each empty if missing."""
    # substring_index returns the whole key if the segment is missing; the prepended slash makes that value empty.
    suffix_exprs = [
        f"substring_index('/' || {column}, '/{part}=', -1)"
        for part in ("year", "month", "day")
    ]
    return [
        f"substring_index(substring_index({suffix}, '/', 1), '=', 1)"
        for suffix in suffix_exprs
    ]


def has_date_parts(column: str) -> Column:
    """Check whether a key has all three date partition values, without validating the date."""
    return expr(" AND ".join(f"{part} != ''" for part in _extract_date_parts(column)))


def file_date(column: str) -> Column:
    """The date in a key like ``events/year=2025/month=10/day=31/a.zip``; null unless it is a real one."""
    return parse_strict_date(
        expr(f"concat_ws('-', {', '.join(_extract_date_parts(column))})")
    )


def resolve_target_table(column: str) -> Column:
    """Map a zip member name to the name of its target raw table, or null if none matches."""
    when_clauses = " ".join(
        f"WHEN contains({column}, '{table.kind}') THEN '{table.name}'"
        for table in RAW_TABLES
    )
    return expr(f"CASE {when_clauses} END")
