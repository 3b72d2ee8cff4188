"""DuckDB SQL equivalents of the queries in ``journeys``, except those that solve systems of equations."""

from trailmart.plans.common_sql import with_shared_ctes

PURCHASE_ATTRIBUTION = with_shared_ctes("""
    WITH kept AS (
        SELECT * FROM device_pairs WHERE event_time IS NOT NULL AND user_custom_id IS NOT NULL
    ), touches AS (
        SELECT user_custom_id, click_id, utm_source, min(event_time) AS touched FROM kept
        WHERE utm_source IS NOT NULL GROUP BY ALL
    ), purchases AS (
        SELECT user_custom_id, event_id, min(event_time) AS bought FROM kept WHERE is_purchase GROUP BY ALL
    ), credits AS (
        SELECT utm_source, count(*) OVER purchase AS n,
               row_number() OVER (purchase ORDER BY touched, click_id, utm_source) AS place
        FROM purchases p LEFT JOIN touches t
            ON p.user_custom_id = t.user_custom_id AND touched BETWEEN bought - INTERVAL 168 HOURS AND bought
        WINDOW purchase AS (PARTITION BY p.user_custom_id, event_id)
    )
    SELECT utm_source, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = n) AS last_touch,
           sum(1 / n) AS linear_credit
    FROM credits GROUP BY utm_source
""")

LAST_PRODUCT_BEFORE_PURCHASE = with_shared_ctes("""
    SELECT page_url, count(*) AS purchases
    FROM (SELECT arg_max(page_url_path, step) FILTER (is_product_page) AS page_url
          FROM (SELECT *, count(*) FILTER (is_purchase) OVER (PARTITION BY click_id ORDER BY step DESC) AS to_come
                FROM page_views)
          WHERE to_come > 0 GROUP BY click_id, to_come)
    GROUP BY page_url
""")

TOP_PURCHASE_PATHS = with_shared_ctes("""
    SELECT (row_number() OVER (ORDER BY purchases DESC, third_last, second_last, last_page))::int AS rank, *
    FROM (SELECT third_last, second_last, last_page, count(*) AS purchases
          FROM (SELECT is_purchase, lag(page_url_path, 3) OVER click AS third_last,
                       lag(page_url_path, 2) OVER click AS second_last, lag(page_url_path) OVER click AS last_page
                FROM page_views WINDOW click AS (PARTITION BY click_id ORDER BY step))
          WHERE is_purchase GROUP BY ALL)
    QUALIFY rank <= 20
""")

PURCHASE_FUNNEL = with_shared_ctes("""
    WITH trails AS (
        SELECT click_id,
               string_agg(CASE WHEN is_product_page THEN '1' WHEN page_url_path = '/cart' THEN '2'
                               WHEN page_url_path = '/payment' THEN '3' WHEN is_purchase THEN '4' ELSE '' END,
                          '' ORDER BY step) AS trail
        FROM page_views GROUP BY click_id
    ), reached AS (
        SELECT device_type, stage, count(*) FILTER (trail LIKE pattern) AS click_count
        FROM trails
        LEFT JOIN (SELECT click_id, min(device_type) AS device_type FROM raw_device_events GROUP BY ALL)
            USING (click_id),
        (VALUES (1, '%1%'), (2, '%1%2%'), (3, '%1%2%3%'), (4, '%1%2%3%4%')) stages(stage, pattern)
        GROUP BY ALL
    )
    SELECT *, click_count / nullif(lag(click_count) OVER (PARTITION BY device_type ORDER BY stage), 0) AS step_rate
    FROM reached
""")

USER_SESSIONS = with_shared_ctes("""
    WITH ordered AS (
        SELECT user_custom_id, event_time, page_url_path, is_purchase, row_number() OVER journey AS place,
               event_time > lag(event_time) OVER journey + INTERVAL 30 MINUTES AS after_gap
        FROM page_views JOIN click_devices USING (click_id) WHERE user_custom_id IS NOT NULL
        WINDOW journey AS (PARTITION BY user_custom_id ORDER BY event_time, event_id, page_url_path)
    )
    SELECT user_custom_id, min(event_time) AS session_start, max(event_time) AS session_end,
           arg_min(page_url_path, place) AS landing_page, arg_max(page_url_path, place) AS exit_page,
           count(*) AS view_count, count(*) FILTER (is_purchase) AS purchases
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_custom_id ORDER BY place) AS gaps FROM ordered)
    GROUP BY user_custom_id, gaps
""")

PAGE_TRANSITIONS = with_shared_ctes("""
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_page) AS probability
    FROM (SELECT a.page_url_path AS from_page, b.page_url_path AS to_page, count(*) AS transitions
          FROM page_views a LEFT JOIN page_views b ON a.click_id = b.click_id AND a.step + 1 = b.step GROUP BY ALL)
""")

PRODUCTS_VIEWED_TOGETHER = with_shared_ctes("""
    WITH seen AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS clicks
        FROM (SELECT DISTINCT click_id, page_url_path AS product FROM page_pairs
              WHERE is_product_page AND click_id IS NOT NULL)
    )
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_clicks,
           count(*) * (SELECT count(DISTINCT click_id) FROM seen) / (a.clicks * b.clicks) AS lift
    FROM seen a JOIN seen b ON a.click_id = b.click_id AND a.product < b.product
    GROUP BY a.product, b.product, a.clicks, b.clicks HAVING count(*) >= 2
""")
