"""Test reruns, interruptions, file replacement and both bucket types. The corrupt objects are synthetic."""

import os
import shutil
import time
import zipfile
from datetime import datetime

import pytest

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_bucket_object,
    to_json_lines,
    make_object_key,
    write_tables,
    make_zip,
)
from trailmart.daily import run_daily
from trailmart.ingest import loader
from trailmart.marts.definitions import EVENTS, MARTS
from trailmart.marts.incremental import update_marts_incrementally
from trailmart.schemas import BUCKET_OBJECTS
from trailmart.sources.bucket import DateRange
from trailmart.storage.table import Table
from trailmart.storage.warehouse import Warehouse
from trailmart.streaming.ingest import FolderWatcher

OCTOBER = DateRange.parse("2025-10-1", "2025-10-31")


def delivery(name, *events, minute=0, day=5):
    json_lines = to_json_lines(
        *(
            {"event_id": event, "click_id": event, "browser_name": event}
            for event in events
        )
    )
    content = make_zip(
        dict.fromkeys(
            ["browser_events", "location_events", "device_events", "geo_events"],
            json_lines,
        )
    )
    return make_bucket_object(
        make_object_key(day, name), content, datetime(2025, 11, 1, 0, minute)
    )


@pytest.fixture
def bucket(spark):
    return lambda *objects: spark.createDataFrame(
        make_arrow_table(BUCKET_OBJECTS, objects), BUCKET_OBJECTS.ddl()
    )


def read_stored_event_ids(warehouse):
    """Return the sorted event IDs, asserting that they match across all four raw tables."""
    rows = (
        warehouse.raw.snapshot()
        .all_rows()
        .selectExpr("coalesce(event_id, click_id)")
        .collect()
    )
    event_ids = sorted(row[0] for row in rows)
    assert event_ids == sorted(event_ids[::4] * 4)
    return event_ids[::4]


def put_object(bucket_dir, bucket_object):
    path = bucket_dir / bucket_object["object_key"]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(bucket_object["content"])


def test_file_is_replaced_only_by_valid_redelivery(warehouse, bucket):
    unchanged_object = delivery("other", "x")
    loader.load_date_range(
        warehouse, bucket(delivery("a", "1", "2"), unchanged_object), OCTOBER
    )
    first_load = warehouse.raw.latest_load
    loader.load_date_range(
        warehouse, bucket(delivery("a", "1", "2"), unchanged_object), OCTOBER
    )
    assert warehouse.raw.latest_load == first_load

    invalid_content = make_zip(
        {"browser_events": b'{"event_id": "half"}\n', "geo_events": b"{"}
    )
    loader.load_date_range(
        warehouse,
        bucket(
            make_bucket_object(make_object_key(5, "a"), invalid_content),
            unchanged_object,
        ),
        OCTOBER,
    )
    assert read_stored_event_ids(warehouse) == ["1", "2", "x"]

    loader.load_date_range(
        warehouse, bucket(delivery("a", "2", "3", minute=1), unchanged_object), OCTOBER
    )
    assert read_stored_event_ids(warehouse) == ["2", "3", "x"]
    loader.load_date_range(
        warehouse,
        bucket(delivery("a", "4", "5", minute=1), unchanged_object),
        OCTOBER,
        force=True,
    )
    assert read_stored_event_ids(warehouse) == ["4", "5", "x"]


def test_interrupted_load_keeps_only_committed_batches_and_resumes(
    spark, warehouse, bucket, monkeypatch
):
    objects_df = bucket(*(delivery(name, name) for name in "abcde"))
    original_object_outcomes = loader.object_outcomes
    calls = []

    def fail_on_second_batch(audit_records):
        calls.append(audit_records)
        if len(calls) == 2:
            raise InterruptedError
        return original_object_outcomes(audit_records)

    monkeypatch.setattr(loader, "object_outcomes", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        loader.load_date_range(warehouse, objects_df, OCTOBER, batch_size=2)
    assert read_stored_event_ids(warehouse) == ["a", "b"]

    reopened_warehouse = Warehouse(spark, warehouse.root)
    loader.load_date_range(reopened_warehouse, objects_df, OCTOBER, batch_size=2)
    assert read_stored_event_ids(reopened_warehouse) == list("abcde")
    assert_same_rows(
        reopened_warehouse.raw.ledger().select("load"), [(0,), (0,), (1,), (1,), (2,)]
    )


@pytest.mark.parametrize(
    "problem",
    [
        make_bucket_object(make_object_key(5, "junk"), b"junk"),
        delivery("never", "n", day=32),
    ],
)
def test_strict_run_fails_before_building_marts_on_every_attempt(
    warehouse, bucket, problem
):
    for _ in range(2):
        with pytest.raises(loader.LoadRejected, match=problem["object_key"]):
            run_daily(
                warehouse, bucket(delivery("a", "1"), problem), OCTOBER, strict=True
            )
    assert not any(warehouse.table(mart).exists for mart in MARTS)


def test_interrupted_mart_rebuild_leaves_mart_intact_and_can_be_retried(
    warehouse, bucket, monkeypatch
):
    skipped_objects = [
        make_bucket_object("misc/undated.zip", b"junk"),
        make_bucket_object(make_object_key(1, "later", month=11), b"junk"),
    ]
    run_daily(
        warehouse, bucket(delivery("a", "1"), *skipped_objects), OCTOBER, strict=True
    )
    original_overwrite = Table.overwrite

    def fail_on_events_mart(table, *args):
        if table.spec is EVENTS:
            raise InterruptedError
        original_overwrite(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite", fail_on_events_mart)
        run_daily(warehouse, bucket(delivery("b", "2")), OCTOBER)
    assert_same_rows(warehouse.table(EVENTS).read(), [(None, "1", None, 1, 0)])
    run_daily(warehouse, bucket(delivery("b", "2")), OCTOBER)
    assert_same_rows(
        warehouse.table(EVENTS).read(),
        [(None, "1", None, 1, 0), (None, "2", None, 1, 0)],
    )


def test_compaction_does_not_affect_table_contents_or_later_loads_and_merges(
    warehouse, bucket
):
    loader.load_date_range(
        warehouse, bucket(delivery("a", "1"), delivery("b", "2")), OCTOBER
    )
    update_marts_incrementally(warehouse, [EVENTS])
    loader.load_date_range(warehouse, bucket(delivery("a", "3", minute=1)), OCTOBER)
    warehouse.raw.compact()
    assert read_stored_event_ids(warehouse) == ["2", "3"]
    assert warehouse.raw.snapshot().browser.count() == 2

    for replacement_id in ("4", "5"):
        loader.load_date_range(
            warehouse,
            bucket(delivery("b", replacement_id, minute=int(replacement_id))),
            OCTOBER,
        )
        update_marts_incrementally(warehouse, [EVENTS])
        assert read_stored_event_ids(warehouse) == ["3", replacement_id]
        assert_same_rows(
            warehouse.table(EVENTS).read(),
            [(None, name, None, 1, 0) for name in ("3", replacement_id)],
        )


def test_incremental_update_counts_imported_rows_and_rejects_expired_snapshot(
    warehouse, bucket, tmp_path
):
    rows = [{"event_id": "0", "click_id": "0", "browser_name": "0"}]
    warehouse.raw.adopt(
        write_tables(
            tmp_path / "old", browser=rows, location=rows, device=rows, geo=rows
        )
    )
    update_marts_incrementally(warehouse, [EVENTS])
    assert_same_rows(warehouse.table(EVENTS).read(), [(None, "0", None, 1, 0)])

    loader.load_date_range(warehouse, bucket(delivery("a", "1")), OCTOBER)
    warehouse.raw.compact()
    for superseded_dir in filter(os.path.isdir, warehouse.superseded_paths()):
        shutil.rmtree(superseded_dir)
    assert read_stored_event_ids(warehouse) == ["0", "1"]
    with pytest.raises(FileNotFoundError, match="expired"):
        update_marts_incrementally(warehouse, [EVENTS])


def test_folder_watcher_loads_new_and_modified_files(warehouse, tmp_path):
    bucket_dir = tmp_path / "bucket"
    watcher = FolderWatcher(warehouse, str(bucket_dir))
    put_object(bucket_dir, delivery("a", "0"))
    query = watcher.watch(every="1 hour")
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    query.stop()
    assert read_stored_event_ids(warehouse) == ["0"]

    for bucket_object in (
        delivery("a", "1", "3"),
        delivery("_b", "2"),
        make_bucket_object(make_object_key(6, "empty"), b""),
    ):
        put_object(bucket_dir, bucket_object)
    watcher.look(batch_id=2)
    assert read_stored_event_ids(warehouse) == ["1", "2", "3"]
    assert_same_rows(
        watcher.result().select("status"), [("loaded",), ("loaded",), ("failed",)]
    )


def test_batches_are_split_at_byte_threshold(warehouse, bucket, monkeypatch):
    monkeypatch.setattr(loader, "BYTES_PER_BATCH", delivery("a", "a")["size_bytes"] + 1)
    loader.load_date_range(
        warehouse, bucket(*(delivery(name, name) for name in "abc")), OCTOBER
    )
    assert_same_rows(warehouse.raw.ledger().select("load"), [(0,), (0,), (1,)])


def test_rows_read_before_late_checksum_failure_are_discarded(warehouse, bucket):
    json_lines = to_json_lines(
        *[{"click_id": "x" * 100}] * 30_000, {"click_id": "last"}
    )
    corrupt_zip = make_zip({"geo_events": json_lines}, zipfile.ZIP_STORED).replace(
        b"last", b"lost"
    )
    report_df = loader.load_date_range(
        warehouse,
        bucket(make_bucket_object(make_object_key(5, "a"), corrupt_zip)),
        OCTOBER,
    )
    assert (
        report_df.first().reason == "bad_archive"
        and read_stored_event_ids(warehouse) == []
    )
