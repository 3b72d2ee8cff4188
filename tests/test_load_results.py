"""Test the loader and its audits against a pure Python reference implementation."""

from datetime import date

from tests import plain_loader
from tests.helpers import TABLES, assert_same_rows, run_sql, write_tables
from trailmart.marts.definitions import EVENTS, LEADING_PAGES
from trailmart.plans import marts_sql, streams
from trailmart.schemas import BUCKET_OBJECTS, BUCKET_OBJECTS_LATER

LOAD_DATE_RANGE = (date(2020, 1, 1), date(2025, 11, 1))


def expected_rows_by_file(data_dir, num_loads):
    """Return the expected rows keyed by (table, file) after `num_loads` loads (1 or 2)."""
    existing_rows, loaded_rows = plain_loader.load(data_dir)
    return (
        existing_rows
        | loaded_rows
        | (
            plain_loader.load(data_dir, state=BUCKET_OBJECTS_LATER)[1]
            if num_loads == 2
            else {}
        )
    )


def write_expected_raw_tables(data_dir, tmp_path, num_loads=1):
    """Write the raw tables expected after `num_loads` loads and return their directory."""
    files = expected_rows_by_file(data_dir, num_loads).items()
    tables = {
        name: [row for (table, _), rows in files if table is spec for row in rows]
        for name, spec in TABLES.items()
    }
    return write_tables(tmp_path / f"expected {num_loads}", **tables)


def test_streaming_load_ingests_every_dated_object(spark, data_dir):
    def get_distinct_ids(table, rows):
        return {
            row["event_id" if "event_id" in table.columns else "click_id"]
            for row in rows
        } - {None}

    existing_rows, loaded_rows = plain_loader.load(data_dir, date.min, date.max)
    files = (existing_rows | loaded_rows).items()
    expected = [
        (table.name, key, len(rows), len(get_distinct_ids(table, rows)))
        for (table, key), rows in files
        if rows
    ]
    assert_same_rows(streams.stream_load_objects(spark, data_dir), expected)


def expected_changes(mart, before_dir, after_dir):
    def get_counts_by_key(data_dir):
        rows = run_sql(data_dir, getattr(marts_sql, mart.name.upper())).fetchall()
        return {row[: len(mart.key)]: row[len(mart.key) :] for row in rows}

    old_counts = get_counts_by_key(before_dir)
    new_counts = get_counts_by_key(after_dir)
    zeros = [0] * len(mart.values)
    return [
        (
            *key,
            (
                "delete"
                if key not in new_counts
                else "update" if key in old_counts else "insert"
            ),
            *new_counts.get(key, zeros),
        )
        for key in old_counts | new_counts
        if old_counts.get(key) != new_counts.get(key)
    ]


def expected_listing_status(delivery):
    if not all(delivery.date_parts):
        return "undated"
    return (
        "bad_date"
        if delivery.date is None
        else "selected" if delivery.within(*LOAD_DATE_RANGE) else "out_of_range"
    )
