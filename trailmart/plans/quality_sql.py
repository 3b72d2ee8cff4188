"""DuckDB SQL equivalents of the queries in ``quality``."""

from trailmart.plans.common_sql import with_shared_ctes
from trailmart.schemas import RAW_TABLES

_HAS_DEVICE = "EXISTS (SELECT 1 FROM raw_device_events d WHERE d.click_id = b.click_id)"
_HAS_GEO = "EXISTS (SELECT 1 FROM raw_geo_events g WHERE g.click_id = b.click_id)"

JOIN_COVERAGE_BY_FILE = with_shared_ctes(f"""
    SELECT input_file_name, count(*) AS browser_rows, count(*) FILTER (NOT located) AS no_location,
           count(*) FILTER (NOT has_device) AS no_device, count(*) FILTER (NOT has_geo) AS no_geo,
           count(*) FILTER (located AND has_device AND has_geo) AS complete,
           count(*) FILTER (event_time IS NULL) AS unreadable_time
    FROM (SELECT *, EXISTS (SELECT 1 FROM raw_location_events l WHERE l.event_id = b.event_id) AS located,
                 {_HAS_DEVICE} AS has_device, {_HAS_GEO} AS has_geo
          FROM timed_rows b)
    GROUP BY ALL
""")

REPEATED_EVENT_IDS = """
    WITH deliveries AS (
        SELECT true AS is_browser, * FROM raw_browser_events
        UNION ALL BY NAME SELECT false AS is_browser, * FROM raw_location_events
    ), variants AS (
        SELECT event_id, count(*) > count(DISTINCT is_browser) AS conflicting
        FROM (SELECT DISTINCT * EXCLUDE (input_file_name) FROM deliveries) GROUP BY event_id
    )
    SELECT event_id, count(*) FILTER (is_browser) AS browser_rows, count(*) FILTER (NOT is_browser) AS location_rows,
           browser_rows * location_rows AS paired_rows, count(DISTINCT input_file_name) AS file_count, conflicting
    FROM deliveries JOIN variants USING (event_id)
    GROUP BY event_id, conflicting HAVING browser_rows > 1 OR location_rows > 1
"""

CONFLICTING_CLICK_ROWS = """
    SELECT click_id, coalesce(d.device_types, 0) AS device_types, coalesce(d.users, 0) AS users,
           coalesce(g.places, 0) AS places
    FROM (SELECT click_id, count(DISTINCT [device_type]) AS device_types, count(DISTINCT [user_custom_id]) AS users
          FROM raw_device_events GROUP BY click_id) d
    FULL JOIN (SELECT click_id, count(DISTINCT [geo_country, geo_region_name]) AS places
               FROM raw_geo_events GROUP BY click_id) g USING (click_id)
    WHERE click_id IS NOT NULL AND (d.device_types > 1 OR d.users > 1 OR g.places > 1)
"""

LATE_ARRIVALS = with_shared_ctes("""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY file_date) AS share
    FROM (SELECT file_date, (file_date - event_time::date)::int AS days_late, count(*) AS row_count
          FROM dated_rows GROUP BY ALL)
""")

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS raw_table, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count, count(*) FILTER (replace(value, ' ', '') = '') AS blank_count,
           count(DISTINCT value) AS distinct_count, max(length(value))::int AS max_length
    FROM (SELECT {column}::text AS value FROM {table.name})"""
    for table in RAW_TABLES
    for column in table.columns
)

RECONCILE_MART_PURCHASES = with_shared_ctes(f"""
    SELECT hour, count(*) AS campaign_purchases, count(*) FILTER (has_device) AS device_purchases,
           count(*) FILTER (has_device AND has_geo) AS region_purchases,
           count(*) FILTER (NOT has_device) AS lost_no_device,
           count(*) FILTER (has_device AND NOT has_geo) AS lost_no_geo
    FROM (SELECT hour, {_HAS_DEVICE} AS has_device, {_HAS_GEO} AS has_geo FROM page_pairs b WHERE is_purchase)
    GROUP BY hour
""")

RECONCILE_LEADING_PAGES = with_shared_ctes("""
    SELECT page_url_path AS page_url, count(*) AS view_count, count(*) FILTER (in_mart) AS credited,
           count(*) FILTER (in_time) AS followed, count(*) FILTER (in_mart AND NOT in_time) AS overcredited,
           count(*) FILTER (in_time AND NOT in_mart) AS missed
    FROM (SELECT *, confirmation_group > 0 AS in_mart,
                 coalesce(event_time <= max(event_time) FILTER (is_purchase) OVER visitor, false) AS in_time
          FROM numbered_pairs
          WINDOW visitor AS (PARTITION BY user_custom_id, if(user_custom_id IS NULL, click_id, NULL)))
    WHERE is_product_page GROUP BY page_url_path
""")

TRAFFIC_ANOMALIES = with_shared_ctes("""
    WITH grid AS (
        SELECT DISTINCT event_time::date + to_hours(h) AS hour FROM timed_rows, range(24) t(h)
        WHERE event_time IS NOT NULL
    ), counts AS (
        SELECT hour, count(event_time) AS events FROM grid LEFT JOIN timed_rows USING (hour) GROUP BY hour
    )
    SELECT a.hour, a.events, median(b.events)::double AS baseline,
           CASE WHEN a.events < baseline / 2 THEN 'low' WHEN a.events > baseline * 2 THEN 'high'
                ELSE 'normal' END AS flag
    FROM counts a
    LEFT JOIN counts b ON hour(a.hour) = hour(b.hour) AND abs(a.hour::date - b.hour::date) BETWEEN 1 AND 7
    GROUP BY a.hour, a.events
""")
