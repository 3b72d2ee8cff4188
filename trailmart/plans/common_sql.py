"""Shared CTEs for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries favour simplicity over scalability, using unoptimized joins, windows and all-pairs comparisons.
The tests compare the Spark results against them. They expect the input tables to be registered as views.
"""

from __future__ import annotations

import re

_EVENT_TIME = r"""CASE
    WHEN regexp_full_match(clock, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?Z?)?')
        THEN try_cast(rtrim(clock, 'Z') AS timestamp)
    WHEN regexp_full_match(
            clock, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?[+-]([01]\d|2[0-3]):[0-5]\d')
        THEN try_cast(clock[:-7] AS timestamp)
            - if(clock[-6] = '-', -1, 1) * try_cast(clock[-5:] || ':00' AS interval)
    WHEN regexp_full_match(clock, '\d{9,10}') THEN make_timestamp(try_cast(clock AS bigint) * 1000000)
    WHEN regexp_full_match(clock, '\d{14}') THEN try_strptime(clock, '%Y%m%d%H%M%S')
    WHEN regexp_full_match(clock, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d') THEN try_strptime(clock, '%d/%m/%Y %H:%M:%S')
    WHEN regexp_full_match(clock, '[A-Z][a-z]{2} \d\d? \d{4} \d\d:\d\d:\d\d')
        THEN try_strptime(clock, '%b %d %Y %H:%M:%S')
END"""

_FILE_DATE = " || '-' || ".join(
    f"split_part([s FOR s IN string_split(input_file_name, '/') IF starts_with(s, '{part}=')][-1], '=', 2)"
    for part in ("year", "month", "day")
)

# CTE definitions in dependency order.
_SHARED_CTES = {
    "timed_rows": f"""
        SELECT *, date_trunc('hour', event_time) AS hour
        FROM (SELECT *, if(year(parsed) > 0, parsed, NULL) AS event_time
              FROM (SELECT *, {_EVENT_TIME} AS parsed
                    FROM (SELECT *, trim(event_timestamp, ' ') AS clock FROM raw_browser_events)))""",
    "dated_rows": rf"""
        SELECT *, if(regexp_full_match(named, '\d{{4}}-\d\d?-\d\d?') AND named >= '0001',
                     try_cast(named AS date), NULL) AS file_date
        FROM (SELECT *, {_FILE_DATE} AS named FROM timed_rows)""",
    "click_devices": """
        SELECT DISTINCT ON (click_id) click_id, device_type, user_custom_id FROM raw_device_events
        ORDER BY click_id, device_type NULLS LAST, user_custom_id NULLS LAST""",
    "click_places": """
        SELECT DISTINCT ON (click_id) click_id, geo_country, geo_region_name FROM raw_geo_events
        ORDER BY click_id, geo_country NULLS LAST, geo_region_name NULLS LAST""",
    "page_pairs": """
        SELECT b.* EXCLUDE (input_file_name), l.* EXCLUDE (event_id, input_file_name),
               coalesce(page_url_path = '/confirmation', false) AS is_purchase,
               coalesce(starts_with(page_url_path, '/product_'), false) AS is_product_page
        FROM timed_rows b JOIN raw_location_events l ON b.event_id = l.event_id""",
    "device_pairs": "SELECT * FROM page_pairs JOIN click_devices USING (click_id)",
    "placed_pairs": "SELECT * FROM device_pairs JOIN click_places USING (click_id)",
    "page_views": """
        SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY event_time, event_id, page_url_path) AS step
        FROM (SELECT DISTINCT click_id, event_id, event_time, page_url_path, is_purchase, is_product_page
              FROM page_pairs WHERE click_id IS NOT NULL AND event_time IS NOT NULL AND page_url_path IS NOT NULL)""",
    "numbered_pairs": """
        SELECT *, row_number() OVER journey AS step,
               count(*) FILTER (is_purchase)
                   OVER (journey ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS confirmation_group
        FROM device_pairs
        WINDOW journey AS (PARTITION BY user_custom_id
                           ORDER BY event_timestamp NULLS LAST, event_id, is_purchase, page_url_path NULLS LAST)""",
    "events_mart": """
        SELECT hour, browser_name, device_type, count(*) AS total_event_count, count(*) FILTER (is_purchase) AS buy_cnt
        FROM device_pairs GROUP BY ALL""",
    "pages_mart": """
        SELECT hour, page_url_path AS page_url, browser_name, device_type, count(*) AS cnt
        FROM numbered_pairs WHERE is_product_page AND confirmation_group > 0 GROUP BY 1, 2, 3, 4""",
    "campaigns_mart": """
        SELECT hour, utm_source, utm_campaign, count(*) AS cnt FROM page_pairs WHERE is_purchase GROUP BY ALL""",
    "sources_mart": """
        SELECT hour, utm_source, count(DISTINCT user_custom_id) AS cnt_users FROM device_pairs GROUP BY ALL""",
    "regions_mart": """
        SELECT hour, geo_country, geo_region_name, count(DISTINCT user_custom_id) AS cnt_users
        FROM placed_pairs WHERE is_purchase GROUP BY ALL""",
}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query references, directly or transitively."""
    ctes: list[str] = []
    for name, definition in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({definition})")
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})" if ctes else query
