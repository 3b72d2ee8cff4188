"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

SOURCE_FILE = "input_file_name"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, columns with their SQL types, and optional primary key."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    def ddl(self, **extra_columns: str) -> str:
        return ", ".join(
            f"`{column}` {dtype}"
            for column, dtype in (self.columns | extra_columns).items()
        )

    def empty(self, spark: SparkSession, **extra_columns: str) -> DataFrame:
        columns = self.columns | extra_columns
        null_exprs = ", ".join(f"cast(NULL AS {dtype})" for dtype in columns.values())
        return spark.sql(f"VALUES ({null_exprs}) LIMIT 0").toDF(*columns)

    def read(self, spark: SparkSession, *paths: str, **extra_columns: str) -> DataFrame:
        """Read Parquet with this schema plus ``extra_columns``. Return an empty DataFrame if no paths are given."""
        if not paths:
            return self.empty(spark, **extra_columns)
        return spark.read.schema(self.ddl(**extra_columns)).parquet(*paths)


class RawTable(TableSpec):
    """A table loaded from one type of JSON Lines archive member."""

    @property
    def kind(self) -> str:
        """The substring of a zip member's name that routes it to this table."""
        return self.name.removeprefix("raw_")

    @property
    def json_keys(self) -> list[str]:
        """The columns parsed from the JSON record rather than derived from the object key."""
        return [column for column in self.columns if column != SOURCE_FILE]


BROWSER = RawTable(
    "raw_browser_events",
    {
        "click_id": "string",
        "event_id": "string",
        "event_timestamp": "string",
        "event_type": "string",
        "browser_name": "string",
        "browser_language": "string",
        "browser_user_agent": "string",
        SOURCE_FILE: "string",
    },
)

GEO = RawTable(
    "raw_geo_events",
    {
        "click_id": "string",
        "geo_country": "string",
        "geo_timezone": "string",
        "geo_region_name": "string",
        "ip_address": "string",
        "geo_latitude": "string",
        "geo_longitude": "string",
        SOURCE_FILE: "string",
    },
)

LOCATION = RawTable(
    "raw_location_events",
    {
        "event_id": "string",
        "page_url": "string",
        "page_url_path": "string",
        "referer_url": "string",
        "referer_medium": "string",
        "utm_medium": "string",
        "utm_source": "string",
        "utm_content": "string",
        "utm_campaign": "string",
        SOURCE_FILE: "string",
    },
)

DEVICE = RawTable(
    "raw_device_events",
    {
        "click_id": "string",
        "device_type": "string",
        "device_is_mobile": "boolean",
        "user_custom_id": "string",
        "user_domain_id": "string",
        "os": "string",
        "os_name": "string",
        "os_timezone": "string",
        SOURCE_FILE: "string",
    },
)

# Ordered by routing priority: a member whose name matches several tables is routed to the first.
RAW_TABLES = (BROWSER, GEO, LOCATION, DEVICE)

BUCKET_OBJECTS = TableSpec(
    "bucket_objects",
    {
        "object_key": "string",
        "last_modified": "timestamp_ntz",
        "size_bytes": "bigint",
        "content": "binary",
    },
    key=("object_key",),
)

# A snapshot of the same bucket at the time of a later run.
BUCKET_OBJECTS_LATER = replace(BUCKET_OBJECTS, name="bucket_objects_later")

CLICK_LABELS = TableSpec(
    "click_labels",
    {"click_id": "string", "is_automated": "boolean", "reviewed_at": "timestamp_ntz"},
    key=("click_id",),
)

LOAD_REQUESTS = TableSpec(
    "load_requests",
    {"request_id": "bigint", "start_date": "string", "end_date": "string"},
    key=("request_id",),
)

DASHBOARD_FILTERS = TableSpec(
    "dashboard_filters",
    {
        "filter_id": "bigint",
        "time_from": "timestamp_ntz",
        "time_to": "timestamp_ntz",
        "browsers": "array<string>",
        "device_types": "array<string>",
        "sources": "array<string>",
        "campaigns": "array<string>",
    },
    key=("filter_id",),
)
