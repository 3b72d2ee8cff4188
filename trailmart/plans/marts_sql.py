"""DuckDB SQL equivalents of the queries in ``marts``."""

from trailmart.plans.common_sql import with_shared_ctes

BROWSER_DEVICE_HOURLY_EVENTS_AGG = with_shared_ctes("SELECT * FROM events_mart")
BROWSER_DEVICE_HOURLY_BUY_LEADING_PAGES_AGG = with_shared_ctes(
    "SELECT * FROM pages_mart"
)
SOURCE_CAMPAIGN_BUY_EVENTS_AGG = with_shared_ctes("SELECT * FROM campaigns_mart")
HOURLY_SOURCES_USERS_AGG = with_shared_ctes("SELECT * FROM sources_mart")
HOURLY_COUNTRY_REGIONS_USERS_AGG = with_shared_ctes("SELECT * FROM regions_mart")

REBUILD_ALL_MARTS = with_shared_ctes("""
    SELECT mart, hour, browser_name, device_type, page_url, utm_source, utm_campaign, geo_country, geo_region_name,
           total_event_count, buy_cnt, cnt, cnt_users
    FROM (SELECT 'browser_device_hourly_events_agg' AS mart, * FROM events_mart
          UNION ALL BY NAME SELECT 'browser_device_hourly_buy_leading_pages_agg' AS mart, * FROM pages_mart
          UNION ALL BY NAME SELECT 'source_campaign_buy_events_agg' AS mart, * FROM campaigns_mart
          UNION ALL BY NAME SELECT 'hourly_sources_users_agg' AS mart, * FROM sources_mart
          UNION ALL BY NAME SELECT 'hourly_country_regions_users_agg' AS mart, * FROM regions_mart)
""")
