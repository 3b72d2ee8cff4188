"""DuckDB SQL equivalents of the queries in ``dashboard``."""

from trailmart.plans.common_sql import with_shared_ctes

_DEVICE_FILTER_COLUMNS = {"browsers": "browser_name", "device_types": "device_type"}
_FILTER_COLUMNS_BY_MART = {
    "events_mart": _DEVICE_FILTER_COLUMNS,
    "pages_mart": _DEVICE_FILTER_COLUMNS,
    "campaigns_mart": {"sources": "utm_source", "campaigns": "utm_campaign"},
    "sources_mart": {"sources": "utm_source"},
    "regions_mart": {},
}

_EMPTY_SELECTION = """(SELECT 0 AS filter_id, NULL::timestamp AS time_from, NULL::timestamp AS time_to,
    NULL::text[] AS browsers, NULL::text[] AS device_types, NULL::text[] AS sources, NULL::text[] AS campaigns)"""

_COMBINATION_PREDICATE = """ AND coalesce(list_bool_or([
    (browsers[i] IS NULL OR browsers[i] IS NOT DISTINCT FROM browser_name)
    AND (device_types[i] IS NULL OR device_types[i] IS NOT DISTINCT FROM device_type)
    FOR i IN generate_series(1, greatest(len(browsers), len(device_types), 0))]), true)"""

# Chart name -> (mart, dimensions, measure).
_CHARTS = {
    "events_per_hour": ("events_mart", "hour", "total_event_count"),
    "purchases_per_hour": ("events_mart", "hour", "buy_cnt"),
    "top_pages": ("pages_mart", "page_url", "cnt"),
    "events_by_browser_device": (
        "events_mart",
        "hour, browser_name, device_type",
        "total_event_count",
    ),
    "purchases_by_browser_device": (
        "events_mart",
        "browser_name, device_type",
        "buy_cnt",
    ),
    "top_pages_by_browser_device": (
        "pages_mart",
        "page_url, device_type, browser_name",
        "cnt",
    ),
    "purchases_by_source_campaign": (
        "campaigns_mart",
        "utm_source, utm_campaign",
        "cnt",
    ),
    "user_share_by_source": ("sources_mart", "utm_source", "cnt_users"),
    "top_regions": ("regions_mart", "geo_region_name", "cnt_users"),
}


def _filtered_mart_sql(
    mart: str, selections: str = "dashboard_filters", lists: str | None = None
) -> str:
    """Build SQL for the mart rows matching each selection; ``lists`` overrides the default list predicates."""
    lists = lists or "".join(
        f" AND (coalesce(len({filter_column}), 0) = 0 OR list_contains({filter_column}, {mart_column}))"
        for filter_column, mart_column in _FILTER_COLUMNS_BY_MART[mart].items()
    )
    return f"""(
        SELECT filter_id, m.* FROM {selections} f, {mart} m
        WHERE CASE WHEN time_from IS NULL AND time_to IS NULL
                   THEN hour > (SELECT max(hour) FROM {mart}) - INTERVAL 24 HOURS
                   ELSE (time_from IS NULL OR hour >= time_from) AND (time_to IS NULL OR hour < time_to) END {lists})"""


def _top_ten_sql(mart: str, dimensions: str, measure: str, alias: str) -> str:
    return with_shared_ctes(
        f"""
        SELECT (row_number() OVER (ORDER BY {alias} DESC, {dimensions}))::int AS rank, *
        FROM (SELECT {dimensions}, sum({measure})::bigint AS {alias} FROM {mart} GROUP BY ALL) QUALIFY rank <= 10"""
    )


def _charts_sql(mart_subqueries: dict[str, str], group_keys: str) -> str:
    """Build SQL for the charts over the given mart subqueries, grouped by ``group_keys``."""

    def build_chart_sql(name: str, mart: str, dimensions: str, measure: str) -> str:
        rank_expr = f"(row_number() OVER (PARTITION BY {group_keys} ORDER BY value DESC, {dimensions}))::int"
        return f"""(
            FROM (SELECT *, {rank_expr if name.startswith("top_") else "NULL::int"} AS rank
                  FROM (SELECT {group_keys}, 'chart_{name}' AS chart, {dimensions}, sum({measure})::bigint AS value
                        FROM {mart_subqueries[mart]} GROUP BY ALL)) WHERE coalesce(rank, 0) <= 10)"""

    chart_queries = [
        build_chart_sql(name, *spec)
        for name, spec in _CHARTS.items()
        if spec[0] in mart_subqueries
    ]
    return f"({' UNION ALL BY NAME '.join(chart_queries)})"


def _filtered_charts_sql(selections: str) -> str:
    return f"""
        SELECT filter_id, chart, hour, page_url, browser_name, device_type, utm_source, utm_campaign, geo_region_name,
               value
        FROM {_charts_sql({mart: _filtered_mart_sql(mart, selections) for mart in _FILTER_COLUMNS_BY_MART}, "filter_id")}"""


def _unfiltered_charts_sql(*marts: str) -> str:
    return _charts_sql(
        {mart: f"(SELECT *, 0 AS whole FROM {mart})" for mart in marts}, "whole"
    )


def _cross_filter_sql(chart_name: str, **join_keys_by_mart: str) -> str:
    """Build SQL that cross-filters the related marts' charts by each row of ``chart_name``."""
    chart_sql = f"(FROM {_unfiltered_charts_sql(_CHARTS[chart_name][0])} WHERE chart = 'chart_{chart_name}')"
    subqueries = {}
    for mart, join_keys in join_keys_by_mart.items():
        condition = " AND ".join(
            f"p.{key} IS NOT DISTINCT FROM m.{key}" for key in join_keys.split()
        )
        subqueries[mart] = (
            f"(SELECT chart AS picked_chart, rank AS picked_rank, m.* FROM {chart_sql} p, {mart} m WHERE {condition})"
        )
    return _charts_sql(subqueries, "picked_chart, picked_rank")


def _totals_sql(mart_label: str, mart: str, measure: str) -> str:
    return f"""
        SELECT filter_id, '{mart_label}' AS mart, count({measure}) AS rows_kept, coalesce(sum({measure}), 0)::bigint AS total
        FROM dashboard_filters LEFT JOIN {_filtered_mart_sql(mart)} USING (filter_id) GROUP BY filter_id"""


CHART_EVENTS_PER_HOUR = with_shared_ctes("""
    SELECT hour, count(*) AS total_events FROM device_pairs GROUP BY ALL
""")

CHART_PURCHASES_PER_HOUR = with_shared_ctes("""
    SELECT hour, count(*) FILTER (is_purchase) AS purchases FROM device_pairs GROUP BY ALL
""")

CHART_TOP_PAGES = _top_ten_sql("pages_mart", "page_url", "cnt", "total_buys")

CHART_EVENTS_BY_BROWSER_DEVICE = with_shared_ctes("""
    SELECT hour, browser_name, device_type, count(*) AS events FROM device_pairs GROUP BY ALL
""")

CHART_PURCHASES_BY_BROWSER_DEVICE = with_shared_ctes("""
    SELECT browser_name, device_type, count(*) FILTER (is_purchase) AS purchases FROM device_pairs GROUP BY ALL
""")

CHART_TOP_PAGES_BY_BROWSER_DEVICE = _top_ten_sql(
    "pages_mart", "page_url, device_type, browser_name", "cnt", "buy_events"
)

CHART_PURCHASES_BY_SOURCE_CAMPAIGN = with_shared_ctes("""
    SELECT *, (sum(purchases) OVER (PARTITION BY utm_source))::bigint AS source_purchases
    FROM (SELECT utm_source, utm_campaign, count(*) AS purchases FROM page_pairs WHERE is_purchase GROUP BY ALL)
""")

CHART_USER_SHARE_BY_SOURCE = with_shared_ctes("""
    SELECT *, user_hours / nullif(sum(user_hours) OVER (), 0) AS share
    FROM (SELECT utm_source, sum(cnt_users)::bigint AS user_hours FROM sources_mart GROUP BY ALL)
""")

CHART_TOP_REGIONS = _top_ten_sql(
    "regions_mart", "geo_region_name", "cnt_users", "buyer_hours"
)

DASHBOARD_DEFAULT_VIEW = with_shared_ctes(
    f"SELECT * EXCLUDE (filter_id) FROM ({_filtered_charts_sql(_EMPTY_SELECTION)})"
)

DASHBOARD_SELECTED_VIEWS = with_shared_ctes(_filtered_charts_sql("dashboard_filters"))

DASHBOARD_FILTER_OPTIONS = with_shared_ctes("""
    SELECT list_name, value, min(hour) AS first_hour, max(hour) AS last_hour
    FROM (SELECT 'browsers' AS list_name, browser_name AS value, hour FROM device_pairs
          UNION ALL SELECT 'device_types', device_type, hour FROM device_pairs
          UNION ALL SELECT 'sources', utm_source, hour FROM device_pairs
          UNION ALL SELECT 'sources', utm_source, hour FROM page_pairs WHERE is_purchase
          UNION ALL SELECT 'campaigns', utm_campaign, hour FROM page_pairs WHERE is_purchase)
    WHERE value IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
""")

FILTER_BROWSER_DEVICE = with_shared_ctes(f"""
    SELECT filter_id, hour, sum(total_event_count)::bigint AS events, sum(buy_cnt)::bigint AS purchases
    FROM {_filtered_mart_sql("events_mart")} GROUP BY ALL
""")

FILTER_SOURCE_CAMPAIGN = with_shared_ctes(f"""
    SELECT filter_id, utm_source, utm_campaign, sum(cnt)::bigint AS purchases
    FROM {_filtered_mart_sql("campaigns_mart")} GROUP BY ALL
""")

CROSS_FILTER_MARTS = with_shared_ctes(f"""
    {_totals_sql("browser_device_hourly_events_agg", "events_mart", "total_event_count")}
    UNION ALL {_totals_sql("browser_device_hourly_buy_leading_pages_agg", "pages_mart", "cnt")}
    UNION ALL {_totals_sql("source_campaign_buy_events_agg", "campaigns_mart", "cnt")}
    UNION ALL {_totals_sql("hourly_sources_users_agg", "sources_mart", "cnt_users")}
    UNION ALL {_totals_sql("hourly_country_regions_users_agg", "regions_mart", "cnt_users")}
""")

EXPORT_CHART_CSV = with_shared_ctes("""
    SELECT utm_source, utm_campaign, count(*) AS purchases FROM page_pairs WHERE is_purchase GROUP BY ALL
""")

FILTER_BROWSER_DEVICE_COMBINATIONS = with_shared_ctes(f"""
    SELECT filter_id, chart, hour, page_url, browser_name, device_type, rank, value
    FROM {_charts_sql({m: _filtered_mart_sql(m, lists=_COMBINATION_PREDICATE) for m in ("events_mart", "pages_mart")}, "filter_id")}
""")

_CROSS_FILTER_QUERIES = [
    _cross_filter_sql("top_pages", pages_mart="page_url"),
    _cross_filter_sql(
        "top_pages_by_browser_device",
        pages_mart="page_url browser_name device_type",
        events_mart="browser_name device_type",
    ),
    _cross_filter_sql("top_regions", regions_mart="geo_region_name"),
]

CROSS_FILTER_CHART_PICKS = with_shared_ctes(f"""
    SELECT picked_chart, picked_rank, chart, hour, page_url, browser_name, device_type, geo_region_name, rank, value
    FROM ({" UNION ALL BY NAME ".join(_CROSS_FILTER_QUERIES)})
""")

EXPORT_DASHBOARD_CSV = with_shared_ctes(f"""
    SELECT chart, hour, page_url, browser_name, device_type, utm_source, utm_campaign, geo_region_name, rank, value,
           if(chart = 'chart_purchases_by_source_campaign', sum(value) OVER (PARTITION BY chart, utm_source), NULL)
               ::bigint AS source_purchases,
           if(chart = 'chart_user_share_by_source', value / nullif(sum(value) OVER (PARTITION BY chart), 0), NULL)
               AS share
    FROM {_unfiltered_charts_sql(*_FILTER_COLUMNS_BY_MART)}
""")
