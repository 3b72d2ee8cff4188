import gzip
import tracemalloc
from hashlib import sha1, sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, encode, lit

from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df, generate_text
from trailmart.llm.fixity import (
    MerkleForest,
    audit_replicas,
    build_forest,
    locate_corruption,
)
from trailmart.llm.warc import hash_records, read_replicas, build_response_record
from trailmart.llm.warc_reader import WarcReader

ARCHIVES_SCHEMA = "replica string, archive string, content binary"


@pytest.fixture(scope="module")
def records(spark):
    """Synthetic WARC records, including a null body, a long body and a body with an embedded WARC header."""
    bodies = [
        None,
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        generate_text(0, 200_000),
    ]
    bodies += [generate_text(seed, 40) for seed in range(37)]
    pages_df = spark.createDataFrame(
        [(f"http://site.test/{i}", body) for i, body in enumerate(bodies)],
        ["url", "html"],
    )
    record_col = build_response_record(
        col("url"), col("html"), lit("2025-01-01T00:00:00Z")
    )
    return [bytes(row[0]) for row in pages_df.select(record_col).collect()]


def offsets(records):
    return [0, *accumulate(map(len, records))]


def flip_bit(content, offset):
    """Simulate corruption by flipping one bit at the given byte offset."""
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def test_records_round_trip(spark, records):
    hashed_df = hash_records(
        make_df(spark, [("a", "x.warc", b"".join(records))], ARCHIVES_SCHEMA)
    )
    expected = [
        (offsets(records)[i], len(record), f"http://site.test/{i}", True)
        for i, record in enumerate(records)
    ]
    assert_same_rows(
        hashed_df.select("offset", "length", "target_uri", "sound"), expected
    )


def test_audit_locates_each_corruption_type(spark, records, either_size):
    intact = b"".join(records)
    record_offsets = offsets(records)
    record_a = records[3]
    record_b = records[4]
    archives = {
        "intact": [intact, intact, intact],
        "bit": [intact, flip_bit(intact, record_offsets[21] - 30), intact],
        "lost header": [flip_bit(intact, record_offsets[5]), intact, intact],
        "most are wrong": [
            flip_bit(intact, record_offsets[8] - 30),
            flip_bit(intact, record_offsets[8] - 30),
            intact,
        ],
        "cut": [intact, intact, intact[: record_offsets[38] + 9]],
        "junk": [intact + b"junk", intact, intact],
        "tie": [record_a, record_b, None],
        None: [record_a, record_a, b""],
    }
    rows = [
        (replica, name, content)
        for name, copies in archives.items()
        for replica, content in zip("abc", copies)
    ]
    audit_df = audit_replicas(
        make_df(spark, [*rows, rows[4], (None, "intact", record_a)], ARCHIVES_SCHEMA),
        "abc",
        4096,
        8,
    ).cache()
    expected = [
        ("bit", "b", "corrupt", record_offsets[20], "a"),
        ("lost header", "a", "corrupt", record_offsets[5], "b"),
        *(
            ("most are wrong", replica, "corrupt", record_offsets[7], "c")
            for replica in "ab"
        ),
        ("cut", "c", "corrupt", record_offsets[38], "a"),
        ("cut", "c", "missing", record_offsets[39], "a"),
        ("junk", "a", "stray", record_offsets[40], None),
        *(("tie", replica, "disputed", 0, None) for replica in "ab"),
        ("", "c", "corrupt", 0, "a"),
    ]
    failures_df = audit_df.filter(
        "status != 'intact' AND (archive, replica) != ('tie', 'c')"
    )
    assert_same_rows(
        failures_df.select("archive", "replica", "status", "offset", "repair_from"),
        expected,
    )
    assert (
        audit_df.filter("archive = 'tie' AND replica = 'c'").first().status == "missing"
    )
    assert (
        audit_df.filter("archive IN ('intact', 'bit')")
        .select("root")
        .distinct()
        .count()
        == 2
    )


def test_skips_subtrees_with_matching_digests(spark, records):
    forest = build_forest(
        make_df(
            spark,
            [(replica, "x", b"".join(records)) for replica in "ab"],
            ARCHIVES_SCHEMA,
        )
    )
    mismatched_leaves_df = forest.levels[0].withColumn(
        "digest", encode("replica", "UTF-8")
    )
    assert (
        locate_corruption(
            MerkleForest([mismatched_leaves_df, *forest.levels[1:]]), "ab"
        ).collect()
        == []
    )


def test_audits_gzipped_files_in_subdirectories(spark, records, tmp_path):
    members = [gzip.compress(record, mtime=0) for record in records]
    intact = b"".join(members)
    member_offsets = offsets(members)
    for replica, content in {
        "a": intact,
        "b": flip_bit(intact, member_offsets[9] + 50),
    }.items():
        (tmp_path / replica / "day 1").mkdir(parents=True)
        (tmp_path / replica / "day 1" / "x.warc.gz").write_bytes(content)
    audit_df = audit_replicas(
        read_replicas(spark, {replica: str(tmp_path / replica) for replica in "ab"}),
        "ab",
    )
    expected = [
        ("a", 40, "intact", None, None),
        ("b", 40, "corrupt", member_offsets[9], "http://site.test/9"),
    ]
    result_df = audit_df.filter("archive = 'day 1/x.warc.gz'").select(
        "replica", "records", "status", "offset", "target_uri"
    )
    assert_same_rows(result_df, expected)


def test_range_reads_match_whole_file_reads(spark, records, tmp_path):
    inner_records = b"".join(records[3:9])
    outer_record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(inner_records),
        inner_records,
    )
    members = [gzip.compress(record, mtime=0) for record in records[3:]]
    files = {
        "_incoming/.hidden.warc": b"".join(records[3:]),
        "quoting.warc": b"".join(
            [records[9], outer_record, *records[10:14], outer_record]
        ),
        "zeroed.warc": inner_records
        + bytes(5000)
        + inner_records[100:]
        + inner_records[:-7],
        "stored.warc.gz": gzip.compress(b"".join(members[:9]), 0, mtime=0)
        + flip_bit(b"".join(members), 1001),
        "empty.warc": b"",
    }
    for name, content in {**files, "index.txt": inner_records}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    expected = hash_records(
        make_df(spark, [("a", *file) for file in files.items()], ARCHIVES_SCHEMA)
    ).collect()
    assert sum(record.length for record in expected) == sum(map(len, files.values()))
    assert_same_rows(
        hash_records(read_replicas(spark, {"a": str(tmp_path)}), range_bytes=1000),
        expected,
    )


def test_reads_large_records_and_gaps_in_bounded_memory(tmp_path):
    block = bytes(40 << 20)
    header = f"WARC/1.1\r\nWARC-Block-Digest: sha1:{sha1(block).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n"
    record = header.encode() + block + b"\r\n\r\n"
    (tmp_path / "long.warc").write_bytes(record + block + record)
    tracemalloc.start()
    with pa.OSFile(str(tmp_path / "long.warc")) as file:
        actual = [
            (entry.digest, entry.sound)
            for entry in WarcReader(file, "long.warc").records(0, file.size())
        ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [
        (sha256(part).digest(), part is record) for part in (record, block, record)
    ]
    assert peak_bytes < len(block) / 2


def test_empty_input(spark):
    assert audit_replicas(make_df(spark, [], ARCHIVES_SCHEMA), "ab").collect() == []
