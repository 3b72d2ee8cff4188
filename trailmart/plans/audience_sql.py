"""DuckDB reference SQL for the queries in ``audience``."""

from trailmart.plans.common_sql import with_shared_ctes

_ACTIVE_USERS_SQL = """
    SELECT *, min(day) OVER (PARTITION BY user_custom_id) AS first_day
    FROM (SELECT DISTINCT user_custom_id, event_time::date AS day FROM timed_rows JOIN click_devices USING (click_id)
          WHERE user_custom_id IS NOT NULL AND event_time IS NOT NULL)"""

EXACT_USER_SHARE_BY_SOURCE = with_shared_ctes("""
    SELECT utm_source, count(user_custom_id) AS users, count(user_custom_id) FILTER (sources = 1) AS exclusive_users,
           count(user_custom_id) / nullif((SELECT count(DISTINCT user_custom_id) FROM device_pairs), 0) AS reach
    FROM (SELECT *, count(*) OVER (PARTITION BY user_custom_id) AS sources
          FROM (SELECT DISTINCT utm_source, user_custom_id FROM device_pairs))
    GROUP BY utm_source
""")

REGION_BUYERS_ROLLUP = with_shared_ctes("""
    SELECT CASE WHEN grouping(geo_country) = 1 THEN 'total' WHEN grouping(geo_region_name) = 1 THEN 'country'
                ELSE 'region' END AS level,
           geo_country, geo_region_name, count(*) AS purchases, count(DISTINCT user_custom_id) AS buyers
    FROM placed_pairs WHERE is_purchase GROUP BY ROLLUP (geo_country, geo_region_name)
""")

LOCAL_ACTIVITY_HEATMAP = with_shared_ctes("""
    WITH zones AS (
        SELECT click_id, min(geo_timezone) AS zone_name FROM raw_geo_events GROUP BY click_id
        HAVING min(geo_timezone) IN (SELECT name FROM pg_timezone_names())
    )
    SELECT isodow(local_time)::int AS weekday, hour(local_time)::int AS local_hour, count(*) AS events,
           count(DISTINCT click_id) AS click_count
    FROM (SELECT click_id, timezone(coalesce(zone_name, 'UTC'), timezone('UTC', event_time)) AS local_time
          FROM timed_rows LEFT JOIN zones USING (click_id) WHERE event_time IS NOT NULL)
    GROUP BY ALL
""")

CAMPAIGN_CONVERSION = with_shared_ctes("""
    SELECT utm_source, utm_campaign, count(DISTINCT click_id) AS click_count,
           count(DISTINCT click_id) FILTER (is_purchase) AS buying_clicks,
           count(DISTINCT event_id) FILTER (is_purchase) AS purchases, buying_clicks / click_count AS conversion_rate
    FROM page_pairs WHERE click_id IS NOT NULL GROUP BY utm_source, utm_campaign
""")

ROLLING_ACTIVE_USERS = with_shared_ctes(f"""
    WITH active AS ({_ACTIVE_USERS_SQL})
    SELECT activity_date, count(*) FILTER (day = activity_date) AS daily_users,
           count(DISTINCT user_custom_id) AS weekly_users, count(*) FILTER (first_day = activity_date) AS new_users
    FROM (SELECT DISTINCT day AS activity_date FROM active) JOIN active ON activity_date - day BETWEEN 0 AND 6
    GROUP BY activity_date
""")

RETENTION_COHORTS = with_shared_ctes(f"""
    WITH active AS ({_ACTIVE_USERS_SQL})
    SELECT first_day AS cohort_date, (day - first_day)::int AS days_since, count(*) AS users, cohort_size,
           count(*) / cohort_size AS retention
    FROM active
    JOIN (SELECT first_day, count(DISTINCT user_custom_id) AS cohort_size FROM active GROUP BY ALL) USING (first_day)
    GROUP BY first_day, day, cohort_size
""")
