"""A small e-commerce dataset with many ties, nulls, duplicates and near-matching values.

All logins, addresses and corrupt files here are synthetic test data.
"""

import random
import zipfile
from datetime import datetime, timedelta, timezone

from tests.helpers import make_bucket_object, to_json_lines, make_object_key, make_zip

PRODUCTS = [
    f"/product_{name}"
    for name in ("", "a", "b", "c", "d", "e", "f", "g", "é", "𝒳", "ｚ")
]
OTHER_PATHS = [
    "/home",
    "/Confirmation",
    "/confirmation/",
    "/productXcart",
    "/products",
    "",
    None,
]
PATHS = PRODUCTS + OTHER_PATHS + ["/cart", "/payment", "/confirmation"] * 2
USERS = [
    "ann@shop.example",
    "Ann@shop.example",
    "bo@shop.example",
    "cy@shop.example",
    "",
    None,
    None,
]
SOURCES = [
    "search",
    "search",
    "Search",
    " mail",
    "mail",
    "(direct)",
    "start",
    "",
    None,
    None,
]
CAMPAIGNS = ["plain", 'say "hi", all', "two\nlines", "cr\r\nlf", " padded ", "", None]
DEVICE_TYPES = ["Mobile", "Mobile", "Desktop", " Desktop", "", None]
REGIONS = ["Nord", "Région", "Région", "", None]
ZONES = [
    "Europe/Berlin",
    "Australia/Adelaide",
    "Asia/Kathmandu",
    "europe/berlin",
    "+03:00",
    "unknown",
    None,
]
OBJECT_KEYS = [
    make_object_key(day, part) for day in (3, 4, 11, 24, 26) for part in "ab"
] + ["misc/undated.zip", make_object_key(31, "x", 2)]

# DST transitions occur in Adelaide on the 5th and in Berlin on the 26th; the 4th and the 11th are 168 hours apart.
START_TIMES = [
    datetime(2025, 10, day, hour)
    for day in (3, 4, 5, 11, 23, 24, 26)
    for hour in (0, 2, 23)
]
TIME_STEPS = [timedelta(minutes=minutes) for minutes in (0, 0, 1, 15, 30, 30, 31)] + [
    timedelta(microseconds=1)
]


def generate_messy_tables(seed=7):
    rng = random.Random(seed)
    tables = {"browser": [], "location": [], "device": [], "geo": []}
    events_per_click = {"monitor": 260, "crawler": 60, None: 25, "": 4} | {
        f"c{n}": rng.randint(1, 9) for n in range(80)
    }
    for click_id, num_events in events_per_click.items():
        _add_click(tables, rng, click_id, num_events)
    for table in ("browser", "location"):
        tables[table] += [
            {**tables[table][0], "event_id": "stuck", "page_url_path": "/confirmation"}
        ] * 25
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 12)
        rows[:] = [{**row, "input_file_name": rng.choice(OBJECT_KEYS)} for row in rows]
        rng.shuffle(rows)
    objects = _make_bucket_objects(tables)
    incremental_objects = _make_incremental_objects(tables, objects)
    return {
        **tables,
        "objects": objects,
        "later": incremental_objects,
        "requests": _make_backfill_requests(),
        "filters": _make_filters(),
    }


def _add_click(tables, rng, click_id, num_events):
    timestamp = rng.choice(START_TIMES)
    source = rng.choice(SOURCES)
    campaign = rng.choice(CAMPAIGNS)
    for i in range(num_events):
        timestamp += rng.choice(TIME_STEPS)
        event_id = rng.choices(
            [f"{click_id}-{i}", f"{click_id}-0", "shared", None], [90, 5, 1, 3]
        )[0]
        tables["browser"].append(
            {
                "click_id": click_id,
                "event_id": event_id,
                "event_timestamp": _random_timestamp_text(rng, timestamp),
                "event_type": rng.choice(["pageview", "  ", None]),
                "browser_name": rng.choice(["Fox", "Fox", "fox", "", None]),
            }
        )
        for _ in range(rng.choices([0, 1, 2], [5, 90, 5])[0]):
            path = rng.choice(PATHS)
            referers = [
                "https://find.example/?q",
                f"https://shop.example{PRODUCTS[i % 5]}",
                None,
            ]
            tables["location"].append(
                {
                    "event_id": event_id,
                    "page_url": path
                    and f"https://shop.example{path}{rng.choice(['', '', '?q=1#x', '#a?b'])}",
                    "page_url_path": path,
                    "referer_url": rng.choice(referers),
                    "utm_source": source if rng.random() < 0.8 else rng.choice(SOURCES),
                    "utm_campaign": campaign,
                }
            )
    user_id = rng.choice([rng.choice(USERS), f"u{rng.randrange(15)}@shop.example"])
    for _ in range(40 if num_events > 20 else rng.choice([0, 1, 2, 2, 3, 3, 4])):
        tables["device"].append(
            {
                "click_id": click_id,
                "device_type": rng.choice(DEVICE_TYPES),
                "device_is_mobile": rng.choice([True, False, None]),
                "user_custom_id": user_id if rng.random() < 0.9 else None,
                "user_domain_id": rng.choice(
                    [f"cookie{rng.randrange(400)}", None, None]
                ),
            }
        )
    for _ in range(40 if num_events > 20 else rng.choice([0, 1, 2, 3, 3])):
        geo_fields = {
            "geo_country": rng.choice(["XA", "XB", None]),
            "geo_region_name": rng.choice(REGIONS),
        }
        tables["geo"].append(
            {"click_id": click_id, "geo_timezone": rng.choice(ZONES), **geo_fields}
        )


def _random_timestamp_text(rng, timestamp):
    weights_by_text = {
        timestamp.isoformat(" "): 70,
        timestamp.isoformat() + "Z": 6,
        (timestamp + timedelta(hours=5, minutes=45)).isoformat() + "+05:45": 4,
        str(int(timestamp.replace(tzinfo=timezone.utc).timestamp())): 4,
        f"{timestamp:%d/%m/%Y %H:%M:%S}": 3,
        f" Oct {timestamp.day} {timestamp:%Y %H:%M:%S} ": 3,
        timestamp.replace(year=2001).isoformat(" "): 2,
        "2025-02-30 10:00:00": 2,
        "undefined": 2,
        None: 4,
    }
    return rng.choices(list(weights_by_text), list(weights_by_text.values()))[0]


def _make_bucket_objects(tables):
    def get_existing_rows(table, key):
        return [row for row in tables[table] if row["input_file_name"] == key]

    def make_visit_members(name, path="/confirmation"):
        return {
            "browser_events.jsonl": to_json_lines(
                {"click_id": name, "event_id": name, "event_timestamp": 1761900000}
            ),
            "location_events.jsonl": to_json_lines(
                {"event_id": name, "page_url_path": path, "input_file_name": "fake"}
            ),
            "device_events.jsonl": to_json_lines(
                {"click_id": name, "device_type": "TV", "device_is_mobile": "false"}
            ),
            "geo_events.jsonl": to_json_lines(
                {"click_id": name, "geo_country": "XC", "screen": {"w": 1}}
            ),
        }

    def make_zip_with_line(name, line):
        return make_zip(
            {
                **make_visit_members(name),
                "more/geo_events.jsonl": b'{"click_id": "x"}\n' + line + b"\n",
            }
        )

    edge_case_members = {
        "out/device_events_and_geo_events.jsonl": b'{"geo_latitude": 0.00050, "geo_longitude": 1E2}\r\n',
        "geo_events_2.jsonl": b' {"ip_address": [1, {"a": 2.0}], "geo_country": 1, "geo_country": null}',
        "device_events.jsonl": to_json_lines(
            {
                "click_id": "monitor",
                "device_type": "Watch",
                "device_is_mobile": "yes",
                "os": True,
                "OS": "x",
            },
            *(
                {"click_id": f"c{i}", "device_type": "", "device_is_mobile": True}
                for i in range(20)
            ),
        ),
        "location_events.jsonl": to_json_lines(
            {"event_id": "c3-0", "page_url_path": "/confirmation"}
        ),
        "BROWSER_EVENTS.JSONL": b"never parsed",
        "notes.txt": b"\n\n",
    }
    malformed_lines = [
        b"",
        b" \t\r",
        b'{"a": 1} x',
        b"{'a': 1}",
        b'{"a": NaN}',
        b"null",
        b'[{"a": 1}]',
        b'{"a": "caf\xe9"}',
    ]
    malformed_lines += [b'{"event_id":"x"},{"frame":""}]} junk']
    oversized_lines = [
        b'{"os": %s}' % (b"9" * 1200),
        b'{"deep": %s%s}' % (b"[" * 1100, b"]" * 1100),
    ]
    oversized_lines += [b'{"%s": 1}' % (b"k" * 60_000)]
    uncompressed_zip = make_zip(make_visit_members("checksum"), zipfile.ZIP_STORED)
    contents = {
        make_object_key(31, "new"): make_zip(make_visit_members("new")),
        make_object_key(31, "odd members"): make_zip(edge_case_members),
        make_object_key(31, "extreme lines"): make_zip(
            {"device_events.jsonl": b"\n".join(oversized_lines)}
        ),
        **{
            key: make_zip({"geo_events": b"{}"})
            for key in (
                make_object_key(31, "_b"),
                make_object_key(31, ".c"),
                f"_in/{OBJECT_KEYS[0]}",
            )
        },
        make_object_key(31, "no members"): make_zip({}),
        make_object_key(31, "it's 100% a+b (копия)"): make_zip(
            make_visit_members("quoted", "/product_a")
        ),
        "year=2019/x/year=2025/month=11=x/day=1/last day.zip": make_zip(
            make_visit_members("last day")
        ),
        "year=2020/month=01/day=01/first day.zip": make_zip(
            make_visit_members("first day")
        ),
        "year=2019/month=12/day=31/too old.zip": make_zip(
            make_visit_members("too old")
        ),
        make_object_key(2, "too new", month=11): make_zip(
            make_visit_members("too new")
        ),
        "year=2025/month=10/day=/undated.zip": make_zip(make_visit_members("undated")),
        "year=2025/month=zz/day=01/bad date.zip": make_zip(
            make_visit_members("bad date")
        ),
        OBJECT_KEYS[0]: make_zip(
            {
                "browser_events.jsonl": to_json_lines(
                    *get_existing_rows("browser", OBJECT_KEYS[0])[5:],
                    {"event_id": "c1-0"},
                )
            }
        ),
        OBJECT_KEYS[1]: make_zip(
            {"location_events.jsonl": b"", "device_events.jsonl": b""}
        ),
        OBJECT_KEYS[2]: make_zip_with_line("failed replacement", b"{"),
        OBJECT_KEYS[3]: make_zip(
            {
                "geo_events.jsonl": to_json_lines(
                    *get_existing_rows("geo", OBJECT_KEYS[3]) * 2
                )
            }
        ),
        make_object_key(30, "not a zip"): b"plain text",
        make_object_key(30, "empty"): b"",
        make_object_key(30, "cut off"): uncompressed_zip[:-30],
        make_object_key(30, "wrong checksum"): uncompressed_zip.replace(b"XC", b"XD"),
        **{
            make_object_key(29, f"bad line {i}"): make_zip_with_line(f"bad {i}", line)
            for i, line in enumerate(malformed_lines)
        },
    }
    return [make_bucket_object(key, content) for key, content in contents.items()]


def _make_incremental_objects(tables, objects):
    """Return a third of the objects unchanged, two re-uploads, and corrections that change past attribution."""

    def make_corrected_zip(table, key, **overrides):
        rows = [
            {**row, **overrides}
            for row in tables[table]
            if row["input_file_name"] == key
        ]
        return make_zip({f"{table}_events.jsonl": to_json_lines(*rows)})

    contents = {
        make_object_key(31, "new"): b"newly broken",
        make_object_key(30, "not a zip"): objects[0]["content"],
        OBJECT_KEYS[4]: make_corrected_zip(
            "location", OBJECT_KEYS[4], page_url_path="/product_a"
        ),
        OBJECT_KEYS[5]: make_corrected_zip(
            "device", OBJECT_KEYS[5], device_type="", user_custom_id="bo@shop.example"
        ),
        OBJECT_KEYS[6]: make_corrected_zip(
            "browser", OBJECT_KEYS[6], event_timestamp="2025-10-01 00:00:00"
        ),
    }
    unchanged = [obj for obj in objects[::3] if obj["object_key"] not in contents]
    return unchanged + [
        make_bucket_object(key, content, datetime(2025, 11, 4))
        for key, content in contents.items()
    ]


def _make_backfill_requests():
    date_ranges = [
        ("2025-10-31", "2025-10-31"),
        ("2025-10-31", "2025-11-1"),
        ("0001-01-01", "2025-10-03"),
        ("2025-10-30", "2025-10-31"),
        ("2025-11-02", "2025-10-01"),
        ("2024-01-01", "2024-12-31"),
        ("2025-02-30", "2025-11-02"),
        ("2025-11-02", ""),
        ("2025-11-02 ", "2025-11-02"),
        ("2025-11", "2025-12"),
    ]
    return [
        {"request_id": i, "start_date": start, "end_date": end}
        for i, (start, end) in enumerate(date_ranges)
    ]


def _make_filters():
    selections = [
        {},
        {
            "browsers": ["Fox", "Fox", None],
            "device_types": [],
            "sources": ["", None],
            "campaigns": [],
        },
        {
            "time_from": datetime(2025, 10, 5, 2),
            "browsers": [None],
            "sources": ["search", "search", "mail"],
        },
        {
            "time_to": datetime(2025, 10, 5, 2),
            "device_types": ["Mobile", ""],
            "campaigns": ["two\nlines", "plain"],
        },
        {
            "time_from": datetime(2025, 10, 4, 0, 30),
            "time_to": datetime(2025, 10, 11, 2, 30),
        },
        {"time_from": datetime(2025, 10, 11), "time_to": datetime(2025, 10, 4)},
        {
            "time_from": datetime(1900, 1, 1),
            "time_to": datetime(9999, 1, 1),
            "browsers": ["FOX"],
        },
    ]
    return [{"filter_id": i, **selection} for i, selection in enumerate(selections)]
