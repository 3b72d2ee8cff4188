"""Data quality checks for the raw tables and the marts built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    datediff,
    expr,
    sort_array,
    to_date,
    unix_date,
)

from trailmart.clickstream import Clickstream
from trailmart.functions.object_keys import file_date
from trailmart.functions.pages import is_product_page, is_purchase
from trailmart.marts.definitions import JOURNEY_ORDER
from trailmart.operators.grouping import nulls_last_key, union_with_label, union_all
from trailmart.operators.skew import find_hot_keys, lookup_join
from trailmart.schemas import BROWSER, LOCATION, RAW_TABLES, SOURCE_FILE, RawTable
from trailmart.storage.scratch import materialize

BASELINE_DAYS = 7
ANOMALY_FACTOR = 2


def join_coverage(raw: Clickstream) -> DataFrame:
    """Count each file's browser rows with an unparseable timestamp or no location, device or geo match in any file."""
    location_keys = (
        raw.location.filter("event_id IS NOT NULL")
        .selectExpr("event_id", "true AS located")
        .distinct()
    )
    events = raw.events.selectExpr(
        SOURCE_FILE, "event_id", "click_id", "event_time IS NULL AS unreadable"
    )
    counts_per_click = (
        lookup_join(events, location_keys, raw.hot_events, "left")
        .groupBy(SOURCE_FILE, "click_id")
        .agg(
            expr("count(*) AS events"),
            expr("count(located) AS located"),
            expr("count_if(unreadable) AS unreadable"),
        )
    )
    return (
        lookup_join(
            counts_per_click, _get_click_match_flags(raw), raw.hot_clicks, "left"
        )
        .groupBy(SOURCE_FILE)
        .agg(
            expr("sum(events) AS browser_rows"),
            expr("sum(events - located) AS no_location"),
            expr("sum(if(has_device, 0, events)) AS no_device"),
            expr("sum(if(has_geo, 0, events)) AS no_geo"),
            expr("sum(if(has_device AND has_geo, located, 0)) AS complete"),
            expr("sum(unreadable) AS unreadable_time"),
        )
    )


def reconcile_purchases(raw: Clickstream) -> DataFrame:
    """Reconcile hourly purchases across the campaign, device and region marts, counting those each join drops."""
    return (
        raw.pairs(where=is_purchase())
        .groupBy("click_id", "hour")
        .agg(F.sum("copies").alias("purchases"))
        .join(_get_click_match_flags(raw), "click_id", "left")
        .groupBy("hour")
        .agg(
            expr("sum(purchases) AS campaign_purchases"),
            expr("sum(if(has_device, purchases, 0)) AS device_purchases"),
            expr("sum(if(has_device AND has_geo, purchases, 0)) AS region_purchases"),
        )
        .selectExpr(
            "*",
            "campaign_purchases - device_purchases AS lost_no_device",
            "device_purchases - region_purchases AS lost_no_geo",
        )
    )


def reconcile_leading_pages(raw: Clickstream) -> DataFrame:
    """Compare views credited by the leading-pages mart with views actually followed by a purchase, per product page.

    The mart orders events by their raw timestamp string and treats all anonymous visitors as one user. The stricter
    count orders by event time and attributes an anonymous view only to a purchase in the same click.
    """
    pairs = raw.pairs("page_url_path", where=is_product_page() | is_purchase()).filter(
        "click_id IS NOT NULL"
    )
    pairs = pairs.select(
        "click_id",
        nulls_last_key(JOURNEY_ORDER).alias("turn"),
        "event_time",
        "page_url_path",
        "copies",
    )
    visitor_key = expr("coalesce('user:' || user_custom_id, 'click:' || click_id)")
    views = materialize(
        lookup_join(pairs, raw.devices, raw.hot_clicks)
        .withColumn("visitor", visitor_key)
        .drop("click_id")
    )

    product_views = views.filter(is_product_page())
    for join_key, order_column in (
        ("user_custom_id", "turn"),
        ("visitor", "event_time"),
    ):
        last_purchases = (
            views.filter(is_purchase())
            .groupBy(join_key)
            .agg(F.max(order_column).alias(f"last_{order_column}"))
        )
        product_views = lookup_join(
            product_views,
            last_purchases,
            find_hot_keys(views, join_key),
            "left",
            nulls_match=True,
        )
    is_credited = "(turn <= last_turn) <=> true"
    precedes_purchase = "(event_time <= last_event_time) <=> true"
    return product_views.groupBy(col("page_url_path").alias("page_url")).agg(
        expr("sum(copies) AS view_count"),
        expr(f"sum(if({is_credited}, copies, 0)) AS credited"),
        expr(f"sum(if({precedes_purchase}, copies, 0)) AS followed"),
        expr(
            f"sum(if({is_credited} AND NOT {precedes_purchase}, copies, 0)) AS overcredited"
        ),
        expr(
            f"sum(if({precedes_purchase} AND NOT {is_credited}, copies, 0)) AS missed"
        ),
    )


def find_duplicate_events(raw: Clickstream) -> DataFrame:
    """Find events with duplicate browser or location rows, and flag duplicates whose payloads differ.

    Duplicates are compared by a 64-bit hash to avoid shuffling URLs and user agents.
    """

    def hash_payloads(table: RawTable, hash_column: str) -> DataFrame:
        # xxhash64 skips nulls, so include null flags to distinguish which columns were null.
        hash_args = ", ".join(
            f"{column} IS NULL, {column}" for column in table.json_keys
        )
        return raw.table(table).selectExpr(
            "event_id", SOURCE_FILE, f"xxhash64({hash_args}) AS {hash_column}"
        )

    return (
        union_all(
            [hash_payloads(BROWSER, "browser"), hash_payloads(LOCATION, "location")]
        )
        .filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(
            expr("count(browser) AS browser_rows"),
            expr("count(location) AS location_rows"),
            expr("count(browser) * count(location) AS paired_rows"),
            expr(f"count(DISTINCT {SOURCE_FILE}) AS file_count"),
            expr(
                "NOT (min(browser) <=> max(browser) AND min(location) <=> max(location)) AS conflicting"
            ),
        )
        .filter("browser_rows > 1 OR location_rows > 1")
    )


def find_conflicting_clicks(raw: Clickstream) -> DataFrame:
    """Find clicks with more than one distinct device type, user or country/region pair. Null counts as a value."""
    click_attributes = union_all(
        [
            raw.device.unpivot(
                "click_id", ["device_type", "user_custom_id"], "subject", "value"
            ),
            raw.geo.selectExpr(
                "click_id",
                "'place' AS subject",
                "geo_country AS value",
                "geo_region_name AS detail",
            ),
        ]
    )
    return (
        click_attributes.filter("click_id IS NOT NULL")
        .distinct()
        .groupBy("click_id")
        .agg(
            expr("count_if(subject = 'device_type') AS device_types"),
            expr("count_if(subject = 'user_custom_id') AS users"),
            expr("count_if(subject = 'place') AS places"),
        )
        .filter("greatest(device_types, users, places) > 1")
    )


def compute_arrival_delays(raw: Clickstream) -> DataFrame:
    """Count browser rows by file date and arrival delay, in calendar days from event date to file date."""
    return (
        raw.events.groupBy(SOURCE_FILE, to_date("event_time").alias("event_date"))
        .count()
        .withColumn("file_date", file_date(SOURCE_FILE))
        .groupBy("file_date", datediff("file_date", "event_date").alias("days_late"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "share",
            col("row_count") / F.sum("row_count").over(Window.partitionBy("file_date")),
        )
    )


def profile_columns(raw: Clickstream) -> DataFrame:
    """Compute null, blank and exact distinct counts and the max length of each raw column, in one scan per table."""
    columns = [(table, column) for table in RAW_TABLES for column in table.columns]

    def unpivot_table(table: RawTable) -> DataFrame:
        stack_args = [
            f"{index}, string({column})"
            for index, (source_table, column) in enumerate(columns)
            if source_table is table
        ]
        return raw.table(table).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
        )

    profiles = (
        union_all(map(unpivot_table, RAW_TABLES))
        .groupBy("number", "value")
        .agg(count("*").alias("copies"))
        .groupBy("number")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
            expr("sum(if(trim(value) = '', copies, 0)) AS blank_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
        )
    )
    values_sql = ", ".join(
        f"({index}, '{table.name}', '{column}')"
        for index, (table, column) in enumerate(columns)
    )
    return (
        profiles.sparkSession.sql(
            f"VALUES {values_sql} AS names(number, raw_table, column_name)"
        )
        .join(profiles, "number", "left")
        .fillna(0, ["row_count", "null_count", "blank_count", "distinct_count"])
        .drop("number")
    )


def detect_hourly_anomalies(raw: Clickstream) -> DataFrame:
    """Flag each hour on dates with traffic as low, normal or high against that hour's median on surrounding dates."""
    hourly_counts = (
        raw.events.groupBy("hour")
        .count()
        .groupBy(to_date("hour").alias("day"))
        .agg(
            expr("map_from_entries(collect_list(struct(hour(hour), count))) AS counts")
        )
        .filter("day IS NOT NULL")
        .withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
        .withColumn("events", expr("coalesce(counts[hour_of_day], 0)"))
    )
    hour_window = Window.partitionBy("hour_of_day").orderBy(unix_date("day"))
    preceding_counts = collect_list("events").over(
        hour_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    following_counts = collect_list("events").over(
        hour_window.rangeBetween(1, BASELINE_DAYS)
    )
    return hourly_counts.withColumn(
        "others", sort_array(concat(preceding_counts, following_counts))
    ).selectExpr(
        "cast(day AS timestamp_ntz) + hour_of_day * interval 1 hour AS hour",
        "events",
        "(get(others, int((size(others) - 1) / 2)) + get(others, int(size(others) / 2))) / 2 AS baseline",
        f"""CASE WHEN events < baseline / {ANOMALY_FACTOR} THEN 'low'
                 WHEN events > baseline * {ANOMALY_FACTOR} THEN 'high' ELSE 'normal' END AS flag""",
    )


def _get_click_match_flags(raw: Clickstream) -> DataFrame:
    """Return ``has_device`` and ``has_geo`` flags for each click in the device or geo table."""
    return (
        union_with_label(
            {
                "device": raw.device.select("click_id"),
                "geo": raw.geo.select("click_id"),
            },
            "kind",
        )
        .filter("click_id IS NOT NULL")
        .groupBy("click_id")
        .agg(
            expr("bool_or(kind = 'device') AS has_device"),
            expr("bool_or(kind = 'geo') AS has_geo"),
        )
    )
