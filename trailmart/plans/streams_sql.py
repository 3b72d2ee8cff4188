"""DuckDB SQL equivalents of the final output of the queries in ``streams``."""

from trailmart.plans.common_sql import with_shared_ctes

STREAM_BROWSER_DEVICE_EVENTS = with_shared_ctes("SELECT * FROM events_mart")
STREAM_LEADING_PAGES = with_shared_ctes("SELECT * FROM pages_mart")
STREAM_CAMPAIGN_PURCHASES = with_shared_ctes("SELECT * FROM campaigns_mart")
STREAM_SOURCE_USERS = with_shared_ctes("SELECT * FROM sources_mart")
STREAM_REGION_BUYERS = with_shared_ctes("SELECT * FROM regions_mart")

STREAM_CLICK_SESSIONS = with_shared_ctes("""
    WITH ordered AS (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY click_id ORDER BY event_time) + INTERVAL 30 MINUTES
                  AS after_gap
        FROM (SELECT DISTINCT click_id, event_id, event_time FROM timed_rows
              WHERE click_id IS NOT NULL AND event_id IS NOT NULL AND event_time IS NOT NULL)
    )
    SELECT click_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY click_id ORDER BY event_time) AS gaps FROM ordered)
    GROUP BY click_id, gaps
""")

STREAM_TRENDING_PRODUCTS = with_shared_ctes("""
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, page_url))::int AS rank,
           page_url, view_count
    FROM (SELECT time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(15 * back) AS window_start,
                 page_url_path AS page_url, count(*) AS view_count
          FROM page_pairs, range(4) t(back) WHERE is_product_page AND event_time IS NOT NULL GROUP BY 1, 2)
    QUALIFY rank <= 5
""")

STREAM_CLOSE_HOURS = with_shared_ctes("""
    WITH arrivals AS (
        SELECT hour, event_time, coalesce(file_date, 'infinity') AS batch FROM dated_rows
    ), clocks AS (
        SELECT batch, (SELECT max(event_time) FROM arrivals a WHERE a.batch < b.batch) AS seen
        FROM (SELECT DISTINCT batch FROM arrivals) b
    )
    SELECT hour, count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows
    FROM (SELECT hour, coalesce(hour + INTERVAL 3 HOURS <= seen, false) AS late FROM arrivals JOIN clocks USING (batch))
    GROUP BY hour
""")
