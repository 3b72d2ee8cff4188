"""Tests for single filter selections and the end-to-end CLI flow from an empty warehouse to a chart."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.helpers import assert_same_rows, read_rows
from trailmart.cli import main
from trailmart.clickstream import Clickstream
from trailmart.dashboard import charts
from trailmart.dashboard.board import Dashboard
from trailmart.dashboard.filters import Selection, apply_selections
from trailmart.marts.definitions import CAMPAIGN_PURCHASES, EVENTS
from trailmart.marts.rebuild import rebuild_mart
from trailmart.schemas import DASHBOARD_FILTERS
from trailmart.sources.tables import read_table


@pytest.mark.parametrize(
    "mart", [EVENTS, CAMPAIGN_PURCHASES], ids=lambda mart: mart.name
)
def test_single_selection_matches_batch_filtering(spark, messy_dir, warehouse, mart):
    mart_df = rebuild_mart(warehouse, Clickstream.from_folder(spark, messy_dir), mart)
    batch_rows = apply_selections(
        mart_df, read_table(spark, messy_dir, DASHBOARD_FILTERS)
    ).collect()
    for filter_row in read_rows(messy_dir, DASHBOARD_FILTERS):
        filter_id = filter_row.pop("filter_id")
        assert_same_rows(
            Selection(**filter_row).apply(mart_df),
            [row[1:] for row in batch_rows if row.filter_id == filter_id],
        )


def test_timezone_aware_bound_is_converted_to_utc(spark):
    mart_df = spark.createDataFrame(
        [(datetime(2025, 10, 1, hour),) for hour in (8, 9)], "hour timestamp_ntz"
    )
    noon_utc_plus_3 = datetime(2025, 10, 1, 12, tzinfo=timezone(timedelta(hours=3)))
    assert_same_rows(
        Selection(time_from=noon_utc_plus_3).apply(mart_df),
        [(datetime(2025, 10, 1, 9),)],
    )


def test_chart_raises_when_mart_has_not_been_built(warehouse):
    with pytest.raises(FileNotFoundError, match=EVENTS.name):
        Dashboard(warehouse).chart(charts.EVENTS_PER_HOUR)


def test_selection_filters_by_combinations_and_picked_values(spark):
    hour = datetime(2025, 10, 1)
    rows = [
        (hour, browser, device)
        for browser in ("Fox", "Owl", None)
        for device in ("Mobile", "TV")
    ]
    mart_df = spark.createDataFrame(
        rows, "hour timestamp_ntz, browser_name string, device_type string"
    )
    selection = Selection(
        combinations=[("Fox", "Mobile"), (None, "TV"), ("Owl", "TV")],
        picked={"page_url": "/x"},
    )
    assert_same_rows(selection.apply(mart_df), [rows[0], rows[1], rows[3], rows[5]])
    assert_same_rows(Selection(picked={"browser_name": None}).apply(mart_df), rows[4:])


def test_cli_end_to_end(spark, messy_dir, warehouse, capsys, monkeypatch):
    monkeypatch.setattr("trailmart.cli.build_session", lambda: spark)

    def run_cli(*args, exit_code=0):
        assert main([*args, "--warehouse", warehouse.root]) == exit_code
        return capsys.readouterr()

    bucket_args = ["--bucket-table", f"{messy_dir}/bucket_objects.parquet"]
    daily_args = [
        "daily",
        *bucket_args,
        "--start-date",
        "2025-10-30",
        "--end-date",
        "2025-11-1",
    ]
    assert (
        "not a zip.zip (bad_archive)"
        in run_cli(*daily_args, "--strict", exit_code=1).err
    )
    assert "has not been built" in run_cli("chart", "top_pages", exit_code=1).err
    assert "bad_archive" in run_cli(*daily_args).out
    assert (
        "2025-10-31 08:00:00\t3\n"
        in run_cli("chart", "events_per_hour", "--device-types", "TV").out
    )

    # The backfill loads "first day.zip", which adds a fourth purchase to that hour.
    _, *report_lines, report_path = run_cli(
        "backfill", *bucket_args, "--requests", f"{messy_dir}/load_requests.parquet"
    ).out.splitlines()
    assert (
        "invalid" in report_lines[-1]
        and len(report_lines) == spark.read.parquet(report_path).count() == 10
    )
    assert "update" in run_cli("catch-up").out
    export_uri = run_cli(
        "chart", "purchases_per_hour", "--csv", "--time-from", "2025-10-01"
    ).out.strip()
    assert (
        Path(urlparse(export_uri).path).read_text()
        == "hour,purchases\n2025-10-31T08:00:00.000,4\n"
    )
    run_cli("compact")
    assert f"{warehouse.root}/raw/" in run_cli("superseded").out
