"""Tables with one row per event, click or purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_first,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from trailmart.clickstream import DEVICE_DEDUP_ORDER, GEO_DEDUP_ORDER, Clickstream
from trailmart.functions.pages import is_product_page, is_purchase
from trailmart.marts.definitions import JOURNEY_ORDER
from trailmart.operators.grouping import first_row_per_key
from trailmart.operators.ordered import with_running_sums
from trailmart.operators.skew import (
    find_hot_keys,
    salt_duplicate_rows,
    skew_join,
    lookup_join,
)
from trailmart.schemas import TableSpec

ENRICHED_EVENTS = TableSpec(
    "enriched_events",
    {
        "event_id": "string",
        "click_id": "string",
        "event_time": "timestamp_ntz",
        "event_type": "string",
        "browser_name": "string",
        "page_url": "string",
        "page_url_path": "string",
        "utm_source": "string",
        "utm_campaign": "string",
        "device_type": "string",
        "user_custom_id": "string",
        "geo_country": "string",
        "geo_region_name": "string",
        "is_purchase": "boolean",
        "is_product_page": "boolean",
    },
)


def deduplicate_device_rows(raw: Clickstream) -> DataFrame:
    """Return one full device row per click. Rows with a null click ID form a single group."""
    return first_row_per_key(raw.device, "click_id", DEVICE_DEDUP_ORDER)


def deduplicate_geo_rows(raw: Clickstream) -> DataFrame:
    """Return one full geo row per click. Rows with a null click ID form a single group."""
    return first_row_per_key(raw.geo, "click_id", GEO_DEDUP_ORDER)


def enrich_events(raw: Clickstream) -> DataFrame:
    """Return one row per matching pair of browser and location rows whose click has both device and geo data."""
    page_columns = ["page_url", "page_url_path", "utm_source", "utm_campaign"]
    clicks = raw.devices.join(raw.places, "click_id")
    return (
        _join_events_with_duplicates(
            raw, ["event_time", "event_type", "browser_name"], page_columns, clicks
        )
        .withColumns(
            {
                "is_purchase": _null_to_false(is_purchase()),
                "is_product_page": _null_to_false(is_product_page()),
            }
        )
        .select(*ENRICHED_EVENTS.columns)
    )


def assign_purchase_groups(raw: Clickstream) -> DataFrame:
    """Label each event with ``confirmation_group``, the user's purchase count from that event onwards.

    Each group ends with a purchase, except group 0, which holds the events after the last purchase.
    All null user IDs are treated as a single user.
    """
    events = _with_reverse_running_counts(raw)
    return events.select(
        "user_custom_id",
        "event_id",
        "event_timestamp",
        "page_url_path",
        "confirmation_group",
    )


def collect_pages_before_purchase(raw: Clickstream) -> DataFrame:
    """Return one row per purchase with the product pages viewed since the user's previous purchase, in order."""
    product_view = when(is_product_page(), struct("events_to_end", "page_url_path"))
    return (
        _with_reverse_running_counts(raw, events_to_end=lit(1))
        .filter("confirmation_group > 0")
        .groupBy("user_custom_id", "confirmation_group")
        .agg(
            F.max(when(col("bought"), col("event_id"))).alias("purchase_event_id"),
            count("*").alias("pair_count"),
            sort_array(collect_list(product_view), asc=False)["page_url_path"].alias(
                "product_pages"
            ),
        )
    )


def _with_reverse_running_counts(raw: Clickstream, **sum_exprs: Column) -> DataFrame:
    """Compute per-user running sums of purchases and any ``sum_exprs`` in reverse event order."""
    journeys = _join_events_with_duplicates(
        raw, ["event_timestamp"], ["page_url_path"], raw.devices
    ).select(
        "user_custom_id",
        *JOURNEY_ORDER,
        "page_url_path",
        _null_to_false(is_purchase()).alias("bought"),
    )
    reverse_order = [
        desc_nulls_first(column)
        for column in (*JOURNEY_ORDER, "bought", "page_url_path")
    ]
    sum_exprs["confirmation_group"] = expr("int(bought)")
    return with_running_sums(journeys, "user_custom_id", reverse_order, sum_exprs)


def _join_events_with_duplicates(
    raw: Clickstream,
    event_columns: list[str],
    page_columns: list[str],
    clicks: DataFrame,
) -> DataFrame:
    """Join events to pages like ``Clickstream.pairs``, but keep duplicate rows, then join ``clicks`` on click ID.

    An event ID can be a hot key on either side of the join. An event with a very large number of location rows
    also makes its click ID a hot key.
    """
    events = raw.events.select("event_id", "click_id", *event_columns).dropna(
        subset=["event_id", "click_id"]
    )
    pages = raw.location.select("event_id", *page_columns).filter(
        "event_id IS NOT NULL"
    )
    hot_page_keys = find_hot_keys(pages, "event_id")
    hot_clicks = raw.hot_clicks
    if hot_page_keys:
        hot_clicks |= find_hot_keys(
            events.filter(hot_page_keys.matches()),
            "click_id",
            weight=hot_page_keys.size(),
        )
    pairs = skew_join(
        events, salt_duplicate_rows(pages, hot_page_keys), raw.hot_events, hot_page_keys
    )
    return lookup_join(pairs, clicks, hot_clicks).drop("bundle")


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
