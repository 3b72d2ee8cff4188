"""Test that streaming jobs interrupted between writes produce the same results as uninterrupted runs."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_object_key,
    read_rows,
    write_tables,
)
from trailmart.clickstream import Clickstream
from trailmart.plans import streams, streams_sql
from trailmart.schemas import BROWSER
from trailmart.storage.files import Files
from trailmart.streaming import activity, marts
from trailmart.streaming.job import STATE_PROVIDER_SETTING
from trailmart.streaming.replay import batch_by_file_date, replay

STREAM_QUERY_NAMES = [
    name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")
]


@pytest.mark.parametrize("name", STREAM_QUERY_NAMES)
def test_restart_after_each_batch_write_is_exactly_once(
    spark, messy_dir, warehouse, monkeypatch, name
):
    original_create = Files.create
    interrupted_tables = set()

    def interrupt_once_per_table(files, path, version):
        original_create(files, path, version)
        table = path.partition("/_commits/")[0]
        if version.split("_")[2] == "1" and table not in interrupted_tables:
            interrupted_tables.add(table)
            raise InterruptedError

    monkeypatch.setattr(Files, "create", interrupt_once_per_table)
    result = None
    while result is None:
        try:
            result = getattr(streams, name)(spark, messy_dir, warehouse.root)
        except StreamingQueryException as error:
            assert "InterruptedError" in str(error)
    assert interrupted_tables
    assert_matches_sql(result, messy_dir, getattr(streams_sql, name.upper()))


def test_deduplication_emits_one_input_row_per_event(spark, data_dir, warehouse):
    input_rows = {tuple(sorted(row.items())) for row in read_rows(data_dir, BROWSER)}
    output_rows = streams.stream_dedupe_events(
        spark, data_dir, warehouse.root
    ).collect()
    assert sorted(row.event_id for row in output_rows) == sorted(
        {dict(row)["event_id"] for row in input_rows} - {None}
    )
    assert {tuple(sorted(row.asDict().items())) for row in output_rows} <= input_rows
    assert_same_rows(
        streams.stream_dedupe_events(spark, data_dir, warehouse.root),
        map(tuple, output_rows),
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, messy_dir, warehouse
):
    streams.stream_dedupe_events(spark, messy_dir, warehouse.root)
    (first_offset_log,) = Path(warehouse.root).glob("streams/*/checkpoint/offsets/0")
    assert "RocksDBStateStoreProvider" in first_offset_log.read_text()
    assert spark.conf.get(STATE_PROVIDER_SETTING, None) is None


def make_event_row(file_day, time_of_day=None, **columns):
    """Build an event row for click "c" on 2025-10-01 that arrives in the input file for ``file_day``."""
    event = {
        "event_id": time_of_day,
        "event_timestamp": time_of_day and f"2025-10-01 {time_of_day}:00",
    }
    return {
        "click_id": "c",
        "input_file_name": make_object_key(file_day, "a"),
        **event,
        **columns,
    }


def test_late_event_merges_two_sessions(spark, warehouse, tmp_path):
    rows = [
        make_event_row(1, "10:00"),
        make_event_row(1, "11:00"),
        make_event_row(1, "11:31"),
    ]
    rows += [make_event_row(2, "10:30"), make_event_row(2, "10:00")]
    job = activity.ClickSessionsJob(warehouse)
    replay(
        job,
        Clickstream.from_folder(spark, write_tables(tmp_path, browser=rows)).browser,
        delivery=batch_by_file_date(),
    )
    sessions = job.sessions
    assert_same_rows(sessions.read(before=1).select("events"), [(1,), (1,), (1,)])
    assert_same_rows(
        sessions.changes_at(1).select("action", "events"),
        [("update", 3), ("delete", None)],
    )


def test_lower_sorting_geo_row_reassigns_purchase_and_removes_old_region(
    spark, warehouse, tmp_path
):
    country_by_day = {1: "XB", 2: "XC", 3: "XA"}
    data_dir = write_tables(
        tmp_path,
        browser=[make_event_row(1, event_id="e")],
        location=[{"event_id": "e", "page_url_path": "/confirmation"}],
        device=[{"click_id": "c", "user_custom_id": "u"}],
        geo=[
            make_event_row(day, geo_country=country)
            for day, country in country_by_day.items()
        ],
    )
    raw = Clickstream.from_folder(spark, data_dir)
    job = marts.RegionBuyersStream(warehouse, raw)
    replay(job, raw.geo, delivery=batch_by_file_date())
    assert_same_rows(job.mart.read(before=2), [(None, "XB", None, 1)])
    assert_same_rows(job.result(), [(None, "XA", None, 1)])


@pytest.mark.parametrize(
    ("options", "batches"), [({}, 3), ({"days_per_delivery": 1000}, 1)]
)
def test_hour_is_published_once_after_grace_period(
    spark, warehouse, tmp_path, options, batches
):
    times = {
        1: ["10:15", "12:59"],
        2: ["10:20", "13:00"],
        3: ["10:25", "09:00", "11:00", None],
    }
    data_dir = write_tables(
        tmp_path,
        browser=[make_event_row(day, time) for day in times for time in times[day]],
    )
    streams.stream_close_hours(spark, data_dir, warehouse.root, **options)
    assert (
        len(list(Path(warehouse.root).glob("streams/*/checkpoint/commits/[0-9]*")))
        == batches
    )
    job_storage = activity.HourlyCountFinalizer(warehouse).home
    published = (
        job_storage.table(activity.CLOSED_HOURS)
        .read()
        .selectExpr("hour(hour)", "on_time_rows")
    )
    assert_same_rows(published, [(10, 2), (11, 1), (12, 1), (13, 1), (None, 1)])
    assert_same_rows(
        job_storage.table(activity.LATE_ROWS).read().select("event_id"),
        [("10:25",), ("09:00",)],
    )


def make_single_click_dataset(spark, tmp_path, visits):
    """Build a single-user, single-click dataset with one event per (file day, event time, path) tuple."""
    rows = [
        make_event_row(
            day,
            event_id=time,
            event_timestamp=f"2025-10-{time}:00",
            page_url_path=path,
            user_custom_id="u",
        )
        for day, time, path in visits
    ]
    return Clickstream.from_folder(
        spark, write_tables(tmp_path, browser=rows, location=rows, device=rows)
    )


def test_batch_prunes_state_partitions_for_other_days(
    spark, warehouse, tmp_path, writes
):
    raw = make_single_click_dataset(
        spark,
        tmp_path,
        [(1, "01 10:00", "/"), (1, "02 10:00", "/"), (2, "02 10:05", "/")],
    )
    for job in (
        marts.SourceUsersStream(warehouse, raw),
        activity.ClickSessionsJob(warehouse),
    ):
        replay(job, raw.browser, delivery=batch_by_file_date())
    october_2_epoch_day = "20363"
    assert set(re.findall(r"day_number=(\d+)", "".join(writes.values()))) == {
        october_2_epoch_day
    }


def test_session_spanning_midnight_extends_in_both_directions(
    spark, warehouse, tmp_path
):
    raw = make_single_click_dataset(
        spark,
        tmp_path,
        [(1, "01 23:50", "/"), (2, "02 00:20", "/"), (3, "01 23:20", "/")],
    )
    job = activity.ClickSessionsJob(warehouse)
    replay(job, raw.browser, delivery=batch_by_file_date())
    assert_same_rows(
        job.result(),
        [("c", datetime(2025, 10, 1, 23, 20), datetime(2025, 10, 2, 0, 20), 3)],
    )


def test_attributed_views_are_removed_from_pending_state(spark, warehouse, tmp_path):
    visits = [
        (1, "01 10:00", "/product_a"),
        (1, "01 12:00", "/product_b"),
        (2, "01 11:00", "/confirmation"),
    ]
    raw = make_single_click_dataset(spark, tmp_path, visits)
    job = marts.LeadingPagesStream(warehouse, raw)
    replay(job, raw.browser, delivery=batch_by_file_date())
    assert_same_rows(job.result().select("page_url", "cnt"), [("/product_a", 1)])
    assert_same_rows(
        job.home.table(marts.PENDING_VIEWS).read().select("page_url"), [("/product_b",)]
    )
