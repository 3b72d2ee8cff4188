"""Business rule tests on small synthetic inputs with hand-computed expected results."""

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, write_tables
from trailmart.plans import dashboard, journeys, marts

PURCHASE_PATH = "/confirmation"


def view(event_id, time_text, path, click="c", user="u", **columns):
    """Build a row for the browser, location and device tables. Short times like '01 10:00:00' are in October 2025."""
    timestamp = (
        f"2025-10-{time_text}" if time_text and len(time_text) == 11 else time_text
    )
    ids = {"event_id": event_id, "click_id": click, "user_custom_id": user}
    return {**ids, "event_timestamp": timestamp, "page_url_path": path, **columns}


def make_timestamp(day, hour, minute=0, second=0):
    return datetime(2025, 10, day, hour, minute, second)


@pytest.fixture
def shop(tmp_path):
    def write(rows, **tables):
        return write_tables(
            tmp_path, **dict.fromkeys(["browser", "location", "device"], rows) | tables
        )

    return write


def test_events_agg_deduplicates_devices_fans_out_locations_and_keeps_null_hour(
    spark, shop
):
    rows = [
        view("a", "01 10:59:59", PURCHASE_PATH),
        view("b", "yesterday", "/home"),
        view("c", "01 10:00:00", "/", click="lone"),
    ]
    devices = [
        {"click_id": "c", "device_type": device_type}
        for device_type in (None, "TV", "Mobile", "Mobile")
    ]
    mart_df = marts.browser_device_hourly_events_agg(
        spark, shop(rows, location=rows + rows[:1], device=devices)
    )
    assert_same_rows(
        mart_df,
        [(make_timestamp(1, 10), None, "Mobile", 2, 2), (None, None, "Mobile", 1, 0)],
    )


def test_attributes_purchases_to_preceding_product_views(spark, shop):
    rows = [
        view("1", "01 10:00:00", "/product_tie_before"),
        view("2", "01 10:00:00", PURCHASE_PATH),
        view("3", "01 10:00:00", "/product_tie_after"),
        view("4", "01 09:00:00", "/productXnot_a_product"),
        view("5", None, "/product_null_clock_is_last"),
        view("6", "05/10/2025 10:00:00", "/product_later_but_sorts_first"),
        view("7", "01 10:00:00", "/product_signed_out", click="x", user=None),
        view("8", None, PURCHASE_PATH, click="y", user=None),
        view("9", "01 09:00:00", "/product_of_another_user", click="z", user="U"),
    ]
    mart_df = marts.browser_device_hourly_buy_leading_pages_agg(
        spark, shop(rows)
    ).select("hour", "page_url", "cnt")
    attributed_views = {
        "tie_before": make_timestamp(1, 10),
        "later_but_sorts_first": make_timestamp(5, 10),
        "signed_out": make_timestamp(1, 10),
    }
    assert_same_rows(
        mart_df,
        [(hour, f"/product_{name}", 1) for name, hour in attributed_views.items()],
    )


def test_time_range_is_start_inclusive_and_defaults_to_last_24_hours(spark, shop):
    time_texts = ["01 10:30:00", "01 11:00:00", "02 10:00:00", None]
    rows = [
        view(str(n), time_text, "/", browser_name="Fox" if n else None)
        for n, time_text in enumerate(time_texts)
    ]
    filters = [
        {
            "filter_id": 1,
            "time_from": make_timestamp(1, 10),
            "time_to": make_timestamp(1, 11),
        },
        {"filter_id": 2, "time_from": make_timestamp(1, 10, 1), "browsers": []},
        {"filter_id": 3},
        {
            "filter_id": 4,
            "time_to": make_timestamp(2, 0),
            "browsers": ["Fox", "Fox", None],
        },
        {"filter_id": 5, "browsers": ["fox"]},
    ]
    hours_by_filter = {
        1: [make_timestamp(1, 10)],
        2: [make_timestamp(1, 11), make_timestamp(2, 10)],
        3: [make_timestamp(1, 11), make_timestamp(2, 10)],
        4: [make_timestamp(1, 11)],
    }
    expected = [
        (filter_id, hour, 1, 0)
        for filter_id, hours in hours_by_filter.items()
        for hour in hours
    ]
    assert_same_rows(
        dashboard.filter_browser_device(spark, shop(rows, filters=filters)), expected
    )


def test_lookback_window_bounds_are_inclusive(spark, shop):
    rows = [
        view("1", "01 09:59:59", "/", click="1", utm_source="too early"),
        view("2", "01 10:00:00", "/", click="2", utm_source="first"),
        view("3", "08 10:00:00", PURCHASE_PATH, click="3", utm_source="last"),
        view("4", "08 10:00:01", "/", click="4", utm_source="too late"),
        view("5", "20 10:00:00", PURCHASE_PATH, click="5"),
    ]
    expected = [("first", 1, 0, 0.5), ("last", 0, 1, 0.5), (None, 1, 1, 1.0)]
    assert_same_rows(journeys.purchase_attribution(spark, shop(rows)), expected)


def test_funnel_stages_count_only_in_order(spark, shop):
    paths_by_click = {
        "whole": ["/product_a", "/", "/cart", "/payment", PURCHASE_PATH],
        "skips": ["/payment", "/product_a", "/cart", PURCHASE_PATH],
    }
    rows = [
        view(f"{click_id}{n}", "01 10:00:00", path, click=click_id)
        for click_id in paths_by_click
        for n, path in enumerate(paths_by_click[click_id])
    ]
    rows.append(view("tv", "01 10:00:00", "/cart", click="tv", device_type="TV"))
    expected = [
        (None, 1, 2, None),
        (None, 2, 2, 1.0),
        (None, 3, 1, 0.5),
        (None, 4, 1, 1.0),
    ]
    assert_same_rows(
        journeys.purchase_funnel(spark, shop(rows)),
        expected + [("TV", n, 0, None) for n in (1, 2, 3, 4)],
    )


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark, shop):
    rows = [
        view("1", "01 23:45:00", "/a"),
        view("2", "02 00:15:00", PURCHASE_PATH, click="d"),
        view("3", "02 00:45:01", "/b"),
    ]
    expected = [
        (
            "u",
            make_timestamp(1, 23, 45),
            make_timestamp(2, 0, 15),
            "/a",
            PURCHASE_PATH,
            2,
            1,
        ),
        (
            "u",
            make_timestamp(2, 0, 45, 1),
            make_timestamp(2, 0, 45, 1),
            "/b",
            "/b",
            1,
            0,
        ),
    ]
    assert_same_rows(journeys.user_sessions(spark, shop(rows * 2)), expected)
