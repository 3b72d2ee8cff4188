"""Tests that compare approximate queries with exact results."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.helpers import run_sql, write_tables
from trailmart.analytics.estimates import QUANTILES, USER_SKETCHES
from trailmart.plans import estimates, marts_sql
from trailmart.plans.common_sql import with_shared_ctes


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a dataset with more users per hour and source than a sketch counts exactly, and a long tail of URLs."""
    events = range(150_000)
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        browser=[
            {"click_id": f"c{n}", "event_id": f"e{n}", "event_timestamp": "2025-10-01"}
            for n in events
        ],
        location=[
            {
                "event_id": f"e{n}",
                "utm_source": f"s{n // 50_000}",
                "page_url": f"/{n if n % 199 else 'heavy'}",
            }
            for n in events
        ],
        device=[
            {"click_id": f"c{n}", "user_custom_id": f"u{n % 80_000}"} for n in events
        ],
        filters=[{"filter_id": 1}, {"filter_id": 2, "sources": ["s0", "s2"]}],
    )


@pytest.fixture(params=["sample", "messy", "empty", "crowd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def is_within_tolerance(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_hourly_users(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in run_sql(data_dir, marts_sql.HOURLY_SOURCES_USERS_AGG).fetchall()
    }
    estimated = {
        row[:2]: row[2]
        for row in estimates.approx_hourly_source_users(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        is_within_tolerance(estimated[key], user_count)
        and (estimated[key] == 0) == (user_count == 0)
        for key, user_count in exact.items()
    )


def test_estimates_users_for_any_selection_from_bounded_sketches(
    spark, data_dir, warehouse
):
    visits_sql = with_shared_ctes(
        "SELECT DISTINCT hour, utm_source, user_custom_id FROM device_pairs WHERE hour IS NOT NULL"
    )
    visits = run_sql(data_dir, visits_sql).fetchall()
    selections = run_sql(
        data_dir, "SELECT filter_id, time_from, time_to, sources FROM dashboard_filters"
    ).fetchall()
    estimated = dict(
        estimates.approx_users_any_range(spark, data_dir, warehouse.root).collect()
    )
    assert len(estimated) == len(selections)
    for filter_id, start, end, sources in selections:
        if not start and not end:
            start = max(hour for hour, _, _ in visits) - timedelta(hours=23)
        users = {
            user
            for hour, source, user in visits
            if (not start or hour >= start) and (not end or hour < end)
            if not sources or (source is not None and source in sources)
        } - {None}
        assert is_within_tolerance(estimated[filter_id], len(users)) and (
            users or estimated[filter_id] == 0
        )
    assert (
        warehouse.table(USER_SKETCHES).read().filter("length(users) > 17000").isEmpty()
    )


def test_source_overlap(spark, data_dir):
    users_by_source = defaultdict(set)
    for source, user in run_sql(
        data_dir,
        with_shared_ctes("SELECT utm_source, user_custom_id FROM device_pairs"),
    ).fetchall():
        if source is not None and user is not None:
            users_by_source[source].add(user)
    rows = estimates.approx_source_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(users_by_source), 2)
    )
    for a, b, approx_union, approx_intersection in rows:
        exact_union = len(users_by_source[a] | users_by_source[b])
        assert (
            is_within_tolerance(approx_union, exact_union)
            and is_within_tolerance(
                approx_intersection,
                len(users_by_source[a] & users_by_source[b]),
                exact_union,
            )
            and 0 <= approx_intersection <= approx_union
        )


def test_heavy_hitter_urls(spark, data_dir):
    view_counts_sql = "SELECT page_url, count(*) FROM raw_location_events WHERE page_url IS NOT NULL GROUP BY ALL"
    view_counts = dict(run_sql(data_dir, view_counts_sql).fetchall())
    total = sum(view_counts.values())
    heavy_hitters = {
        url: count for url, count in view_counts.items() if count * 200 >= total
    }
    assert dict(estimates.approx_heavy_urls(spark, data_dir).collect()) == heavy_hitters


def test_time_to_purchase(spark, data_dir):
    sorted_durations_sql = with_shared_ctes("""
        SELECT device_type, list(wait ORDER BY wait)
        FROM (SELECT click_id,
                     (epoch_us(min(event_time) FILTER (is_purchase)) - epoch_us(min(event_time))) / 1e6 AS wait
              FROM page_views GROUP BY click_id HAVING bool_or(is_purchase))
        LEFT JOIN click_devices USING (click_id) GROUP BY device_type""")
    durations_by_device = dict(run_sql(data_dir, sorted_durations_sql).fetchall())
    rows = estimates.approx_time_to_purchase(spark, data_dir).collect()
    assert {row.device_type: row.buying_clicks for row in rows} == {
        device_type: len(durations)
        for device_type, durations in durations_by_device.items()
    }
    for row in rows:
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * row.buying_clicks), 1)
            max_rank = min(
                math.ceil((quantile + 0.01) * row.buying_clicks), row.buying_clicks
            )
            assert (
                durations_by_device[row.device_type][min_rank - 1]
                <= row[name]
                <= durations_by_device[row.device_type][max_rank - 1]
            )
