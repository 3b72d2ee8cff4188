"""DuckDB SQL equivalents of the queries in ``events``."""

from trailmart.plans.common_sql import with_shared_ctes

PARSE_EVENT_TIMES = with_shared_ctes(
    "SELECT event_id, event_timestamp, event_time, hour FROM timed_rows"
)

DEVICE_PER_CLICK = """
    SELECT DISTINCT ON (click_id) * FROM raw_device_events
    ORDER BY click_id, device_type NULLS LAST, user_custom_id NULLS LAST, device_is_mobile NULLS FIRST,
             user_domain_id NULLS FIRST, os NULLS FIRST, os_name NULLS FIRST, os_timezone NULLS FIRST, input_file_name
"""

GEO_PER_CLICK = """
    SELECT DISTINCT ON (click_id) * FROM raw_geo_events
    ORDER BY click_id, geo_country NULLS LAST, geo_region_name NULLS LAST, geo_timezone NULLS FIRST,
             ip_address NULLS FIRST, geo_latitude NULLS FIRST, geo_longitude NULLS FIRST, input_file_name
"""

ENRICHED_EVENTS = with_shared_ctes("""
    SELECT event_id, click_id, event_time, event_type, browser_name, page_url, page_url_path, utm_source, utm_campaign,
           device_type, user_custom_id, geo_country, geo_region_name, is_purchase, is_product_page
    FROM placed_pairs
""")

PURCHASE_SEGMENTS = with_shared_ctes("""
    SELECT user_custom_id, event_id, event_timestamp, page_url_path, confirmation_group FROM numbered_pairs
""")

PURCHASE_SEGMENT_PAGES = with_shared_ctes("""
    SELECT user_custom_id, confirmation_group, arg_max(event_id, step) AS purchase_event_id, count(*) AS pair_count,
           coalesce(list(page_url_path ORDER BY step) FILTER (is_product_page), []) AS product_pages
    FROM numbered_pairs GROUP BY 1, 2 HAVING bool_or(is_purchase)
""")
