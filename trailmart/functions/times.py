"""Event timestamp functions. All results are zone-naive UTC, regardless of session time zone and ANSI mode."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, when

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_ISO_TIME = rf"[ T]{_TIME}(?:\.\d{{1,6}})?"
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Timestamp formats sent by clients, most common first.
_ISO = rf"^{_DATE}(?:{_ISO_TIME}Z?)?\z"
_ISO_WITH_OFFSET = rf"^{_DATE}{_ISO_TIME}[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
_EPOCH_SECONDS = r"^\d{9,10}\z"
_COMPACT = rf"^({_YEAR})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
_DAY_FIRST = rf"^(\d\d)/(\d\d)/({_YEAR}) ({_TIME})\z"
_MONTH_NAME = rf"^(?:{'|'.join(_MONTHS)}) (\d\d?) ({_YEAR}) ({_TIME})\z"

# Precedes every event time, so integer division of the elapsed time always rounds down.
_ORIGIN = "timestamp_ntz'0000-01-01 00:00:00'"

# IANA time zones that the JVM can convert but omits from its available zone IDs.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def event_time(column: str = "event_timestamp") -> Column:
    """Parse a client timestamp string, returning null for unsupported formats and invalid dates.

    Each format is matched by regex first, because Spark's casts also accept partial dates and
    trailing text, and its format parser depends on session settings.
    """
    text = f"trim({column})"
    month_number = f"find_in_set(left({text}, 3), '{','.join(_MONTHS)}')"

    def normalize_and_cast(pattern: str, replacement: str) -> str:
        return f"try_cast(regexp_replace({text}, r'{pattern}', {replacement}) AS timestamp_ntz)"

    parsers = {
        _ISO: f"try_cast({text} AS timestamp_ntz)",
        _ISO_WITH_OFFSET: f"try_cast(left({text}, length({text}) - 6) AS timestamp_ntz)"
        f" - try_cast(right({text}, 6) AS interval hour to minute)",
        _EPOCH_SECONDS: f"timestamp_ntz'1970-01-01 00:00:00' + try_cast({text} AS bigint) * interval 1 second",
        _COMPACT: normalize_and_cast(_COMPACT, "'$1-$2-$3 $4:$5:$6'"),
        _DAY_FIRST: normalize_and_cast(_DAY_FIRST, "'$3-$2-$1 $4'"),
        _MONTH_NAME: normalize_and_cast(
            _MONTH_NAME, f"concat('$2-', string({month_number}), '-$1 $3')"
        ),
    }
    branches = " ".join(
        f"WHEN {text} RLIKE r'{pattern}' THEN {parser}"
        for pattern, parser in parsers.items()
    )
    return expr(f"CASE {branches} END")


def floor_time(column: str, minutes: int) -> Column:
    """Round a timestamp down to the start of its ``minutes``-long interval.

    Unlike ``date_trunc``, this never converts through the session time zone.
    """
    interval = f"interval {minutes} minutes"
    return expr(f"{_ORIGIN} + (({column} - {_ORIGIN}) div {interval}) * {interval}")


def floor_to_hour(column: str = "event_time") -> Column:
    return floor_time(column, 60)


def utc_literal(timestamp: datetime) -> Column:
    """Build a literal comparable with event times. Naive datetimes are treated as UTC, not local time."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"timestamp_ntz'{timestamp.isoformat()}'")


def parse_strict_date(text: Column) -> Column:
    """Parse a year-month-day date with a four-digit year and optional zero padding; return null if invalid."""
    return when(text.rlike(rf"^{_YEAR}-\d\d?-\d\d?\z"), text.try_cast("date"))


def zone_or_utc(spark: SparkSession, column: str) -> Column:
    """Return the column's time zone if it exactly matches an IANA name, otherwise 'UTC'."""
    jvm_zones = spark._jvm.String.join(
        ",", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zones = sorted(
        {zone for zone in jvm_zones if not zone.startswith("SystemV/")}.union(
            _UNLISTED_ZONES
        )
    )
    zone_literals = ", ".join(f"'{zone}'" for zone in zones)
    return expr(
        f"CASE WHEN {column} IN ({zone_literals}) THEN {column} WHEN {column} = 'ROC' THEN 'Asia/Taipei' ELSE 'UTC' END"
    )
