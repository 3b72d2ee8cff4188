"""Tests for column expressions. The malformed timestamps, object keys and JSON lines are synthetic."""

import json
import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import convert_timezone, expr, hour, lit
from tests.helpers import assert_same_rows, settings
from trailmart.functions.object_keys import file_date, resolve_target_table
from trailmart.functions.times import event_time, floor_to_hour, zone_or_utc

VALID_TIMESTAMPS = {
    "2025-10-05 02:30:00": datetime(2025, 10, 5, 2, 30),
    "  2025-10-05T02:30:00.5Z ": datetime(2025, 10, 5, 2, 30, 0, 500_000),
    "2025-10-05 23:59:59.999999": datetime(2025, 10, 5, 23, 59, 59, 999_999),
    "2025-10-05T00:10:00+05:45": datetime(2025, 10, 4, 18, 25),
    "2025-12-31 23:50:00.25-00:30": datetime(2026, 1, 1, 0, 20, 0, 250_000),
    "2024-02-29": datetime(2024, 2, 29),
    "0001-01-01 00:59:00": datetime(1, 1, 1, 0, 59),
    "1582-10-10 12:30:00": datetime(1582, 10, 10, 12, 30),
    "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    "999999999": datetime(2001, 9, 9, 1, 46, 39),
    "9999999999": datetime(2286, 11, 20, 17, 46, 39),
    "20251005023000": datetime(2025, 10, 5, 2, 30),
    "05/10/2025 02:30:00": datetime(2025, 10, 5, 2, 30),
    "Oct 5 2025 02:30:00": datetime(2025, 10, 5, 2, 30),
    "Jan 31 2001 00:00:01": datetime(2001, 1, 31, 0, 0, 1),
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        " ",
        "undefined",
        "now",
        "epoch",
        "2025",
        "2025-10",
        "2025-1-5",
        "10:00:00",
        "2025-10-05T",
    ),
    *(
        "2025-02-29",
        "2025-13-01 00:00:00",
        "2025-10-05 24:00:00",
        "2025-10-05 10:00:60",
        "0000-01-01",
    ),
    *(
        "2025-10-05 10:00",
        "2025-10-05 10:00:00.",
        "2025-10-05 10:00:00.1234567",
        "2025-10-05 10:00:00 UTC",
    ),
    *(
        "2025-10-05 10:00:00+0300",
        "2025-10-05 10:00:00+24:00",
        "2025-10-05Z",
        "2025-10-05\n",
        "\t2025-10-05",
    ),
    *(
        "12345678",
        "17596584000",
        "1759658400.5",
        "-759658400",
        "١٧٥٩٦٥٨٤٠٠",
        "20251305023000",
    ),
    *(
        "10/13/2025 00:00:00",
        "5/10/2025 00:00:00",
        "Feb 30 2025 00:00:00",
        "October 5 2025 00:00:00",
    ),
]


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_event_time_parses_only_supported_formats(spark, ansi):
    expected = [
        (text, timestamp, timestamp.replace(minute=0, second=0, microsecond=0))
        for text, timestamp in VALID_TIMESTAMPS.items()
    ]
    expected += [(text, None, None) for text in INVALID_TIMESTAMPS]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = texts(spark, [row[0] for row in expected]).withColumn(
            "event_time", event_time("text")
        )
        assert_same_rows(parsed_df.withColumn("hour", floor_to_hour()), expected)


def test_file_date_uses_last_value_of_each_partition_key(spark):
    expected = {
        "year=2025/month=1/day=5": date(2025, 1, 5),
        "day=5/line\nbreak/year=2023/month=01/year=2024=x/a.zip": date(2024, 1, 5),
        "year=2024/month=01/day=05/birthday=06": date(2024, 1, 5),
        "year=2024/month=01/day=05/day=/a.zip": None,
        "year=2024/month=01/day=05.zip": None,
        "year=2024/month=01/day=05\n": None,
        "Year=2024/month=01/day=05/a.zip": None,
        "year=24/month=01/day=05/a.zip": None,
        "year=2024/month=001/day=05/a.zip": None,
        "year=2025/month=02/day=29/a.zip": None,
    }
    assert_same_rows(
        texts(spark, expected).select("text", file_date("text")), expected.items()
    )


def test_members_are_routed_to_first_matching_table(spark):
    expected = {
        "out/device_events_1.jsonl": "raw_device_events",
        "device_events/location_events": "raw_location_events",
        "location_events_and_geo_events": "raw_geo_events",
        "geo_events/browser_events.txt": "raw_browser_events",
        "BROWSER_EVENTS.JSONL": None,
        "browser-events.jsonl": None,
    }
    assert_same_rows(
        texts(spark, expected).select("text", resolve_target_table("text")),
        expected.items(),
    )


def test_timezone_falls_back_to_utc_unless_name_matches_exactly(spark):
    expected_hours = {
        "Asia/Tokyo": 9,
        "EST": 19,
        "ROC": 8,
        "asia/tokyo": 0,
        "JST": 0,
        "+09:00": 0,
        "Asia/Tokyo ": 0,
        None: 0,
    }
    local_time = convert_timezone(
        lit("UTC"), zone_or_utc(spark, "text"), expr("timestamp_ntz'2025-10-05'")
    )
    assert_same_rows(
        texts(spark, expected_hours).select("text", hour(local_time)),
        expected_hours.items(),
    )


def generate_fuzzed_lines(count):
    rng = random.Random(3)
    nested_json = '{"a": "x\\n\\u00e9", "b": -1.5e3, "c": [true, null, {"a": ""}]}'
    valid_json_lines = [
        nested_json,
        '{"a":"1","z":"é"}',
        '{"a": -1.50, "b": null}',
        "{}",
        "[{}]",
        '"a"',
        "10",
    ]
    fuzz_tokens = [
        *"{}[]\",:\\ \t\r\x00\x1c\xa0﻿0-.e/'",
        "{}",
        "NaN",
        "null",
        "//",
        '],"x":[',
    ]
    for _ in range(count):
        line = rng.choice(valid_json_lines)
        for _ in range(rng.randrange(3)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", *fuzz_tokens])
                + line[position + rng.choice([0, 0, 1, 9]) :]
            )
        yield line.encode(rng.choice(["utf-8"] * 9 + ["latin-1"]), "ignore")
