"""Test helpers for building input tables and comparing results."""

import io
import json
import math
import zipfile
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from trailmart import schemas
from trailmart.operators.joins import BROADCAST_BYTES_SETTING
from trailmart.operators.skew import HOT_KEY_ROWS_SETTING

# Force small tables through the large-scale code paths: hot keys, shuffle joins and multiple partitions.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "20",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

TABLES = {
    "browser": schemas.BROWSER,
    "location": schemas.LOCATION,
    "device": schemas.DEVICE,
    "geo": schemas.GEO,
    "objects": schemas.BUCKET_OBJECTS,
    "later": schemas.BUCKET_OBJECTS_LATER,
    "requests": schemas.LOAD_REQUESTS,
    "filters": schemas.DASHBOARD_FILTERS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(spec, rows):
    """Build an Arrow table from a list of dicts, filling missing values with null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def write_tables(data_dir, **rows_by_table):
    """Write all input tables as Parquet from lists of dicts. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, spec in TABLES.items():
        rows = [
            {schemas.SOURCE_FILE: "earlier.zip", **row}
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(make_arrow_table(spec, rows), data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def read_rows(data_dir, spec):
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def to_json_lines(*records):
    return "".join(
        json.dumps(record, ensure_ascii=False) + "\n" for record in records
    ).encode()


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def make_bucket_object(key, content, last_modified=datetime(2025, 11, 3)):
    return {
        "object_key": key,
        "last_modified": last_modified,
        "size_bytes": len(content),
        "content": content,
    }


def make_object_key(day, name, month=10):
    return f"events/year=2025/month={month:02}/day={day:02}/{name}.zip"


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables in ``data_dir`` and return the relation."""
    conn = duckdb.connect()
    for spec in TABLES.values():
        conn.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(spec.name)
    return conn.sql(query)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame's rows equal the expected tuples in any order, comparing floats within ``tolerance``."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
            if both_floats
            else left == right
        )

    actual, expected = sorted(map(tuple, actual.collect()), key=sort_key), sorted(
        expected, key=sort_key
    )
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(values_match(*values) for values in zip(*pair, strict=True))
    ]
    assert not mismatches, f"got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual, data_dir, query):
    expected = run_sql(data_dir, query)
    assert actual.columns == expected.columns, f"got columns {actual.columns}"
    assert_same_rows(actual, expected.fetchall())


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark config values. A value of None resets the key to its default."""

    def apply_conf(conf):
        for key, value in conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_values = {key: spark.conf.get(key, None) for key in values}
    apply_conf(values)
    try:
        yield
    finally:
        apply_conf(original_values)
