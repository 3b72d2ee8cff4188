"""WARC (ISO 28500) record serialization, and parallel record hashing for archives of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trailmart.llm.batches import map_batches
from trailmart.llm.warc_reader import WarcReader
from trailmart.operators.grouping import union_with_label
from trailmart.operators.joins import broadcast_if_small
from trailmart.session import get_shuffle_partitions
from trailmart.sources.bucket import read_folder
from trailmart.sources.folders import Folder
from trailmart.storage.scratch import materialize

RANGE_BYTES = 128 << 20

_RECORDS_PER_BATCH = 10_000

_RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "target_uri": pa.string(),
        "sound": pa.bool_(),
    }
)
_RANGE_RECORD_SCHEMA = _RECORD_SCHEMA.append(pa.field("start", pa.int64()))
_RANGE_KEY = ["replica", "archive", "start"]


def build_response_record(url: Column, html: Column, fetched_at: Column) -> Column:
    """Serialize a page as a WARC response record. ``fetched_at`` is ISO 8601; null URL or HTML is treated as empty."""
    url = regexp_replace(coalesce(url, lit("")), r"[\r\n]", "")
    html = coalesce(html, lit(""))
    block = concat(
        lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), html
    )
    uuid = regexp_replace(
        md5(concat_ws(" ", fetched_at, url)),
        "(.{8})(.{4}).(.{3}).(.{3})(.*)",
        "$1-$2-3$3-8$4-$5",
    )
    header = format_string(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
        "WARC-Block-Digest: sha256:%s\r\nContent-Type: application/http; msgtype=response\r\n"
        "Content-Length: %s\r\n\r\n",
        *(uuid, fetched_at, url, sha2(block, 256), octet_length(block)),
    )
    return concat(header, block, lit("\r\n\r\n")).cast("binary")


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the WARC files under each folder: ``replica``, ``archive`` (relative path), ``folder``, ``size_bytes``.

    Includes empty and hidden files. No files are opened.
    """
    files = union_with_label(
        {replica: read_folder(spark, folder) for replica, folder in folders.items()},
        "replica",
    )
    archives = files.where(col("object_key").rlike(r"\.warc(\.gz)?\z"))
    return archives.selectExpr(
        "replica", "object_key AS archive", "folder", "size_bytes"
    )


def hash_records(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Split archives, uncompressed or gzipped per record, into records and hash each one.

    Accepts rows of ``replica``, ``archive`` and ``content``, or a file listing from ``read_replicas``. Files are
    read in parallel ranges of ``range_bytes``, with the same result as a sequential read.

    Every byte belongs to exactly one output row, which holds the record's ``offset``, ``length``, SHA-256 ``digest``
    of the stored bytes and ``target_uri``. ``sound`` is true if the framing is valid and the checksum, if any,
    matches. Unparseable bytes form one invalid record that ends where the next record starts. Empty content yields
    one zero-length record, null content yields no rows, and null names are treated as empty.
    """
    if "content" not in archives.columns:
        return _hash_files(archives, range_bytes)
    normalized = archives.selectExpr(
        "coalesce(replica, '') AS replica",
        "coalesce(archive, '') AS archive",
        "content",
    )
    return _flat_map_rows(normalized, _iter_content_records, _RECORD_SCHEMA)


def _hash_files(files: DataFrame, range_bytes: int) -> DataFrame:
    """Read each byte range from a speculative record boundary, then re-read ranges misaligned with earlier records.

    Misalignment only occurs when a range starts in corrupt data or in a record that embeds another record. Each
    pass fixes at least the first misaligned range of each file.
    """
    starts_expr = (
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {range_bytes}L)) AS start"
    )
    ranges = files.selectExpr(
        "replica", "archive", "folder", "size_bytes", starts_expr
    ).distinct()
    ranges = materialize(
        ranges.selectExpr(
            *_RANGE_KEY, "folder", f"least(start + {range_bytes}L, size_bytes) AS stop"
        )
    )
    records = materialize(
        _read_ranges(ranges.withColumn("first_offset", expr("if(start = 0, 0L, NULL)")))
    )
    while not (
        misaligned_ranges := materialize(_find_misaligned_ranges(ranges, records))
    ).isEmpty():
        aligned_records = records.join(
            broadcast_if_small(misaligned_ranges), _RANGE_KEY, "left_anti"
        )
        records = materialize(
            aligned_records.unionByName(_read_ranges(misaligned_ranges))
        )
    return records.select(*_RECORD_SCHEMA.names)


def _find_misaligned_ranges(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ranges whose records do not start at ``first_offset``, the end of the preceding ranges' records."""
    extents = records.groupBy(*_RANGE_KEY).agg(
        expr("min(offset) AS begins"), expr("max(offset + length) AS ends")
    )
    preceding_window = (
        Window.partitionBy("replica", "archive")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = ranges.join(extents, _RANGE_KEY, "left").withColumn(
        "first_offset", F.max("ends").over(preceding_window)
    )
    return with_offsets.where(
        "first_offset >= start AND NOT (begins <=> if(first_offset < stop, first_offset, NULL))"
    )


def _read_ranges(ranges: DataFrame) -> DataFrame:
    repartitioned = ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), *_RANGE_KEY
    )
    return _flat_map_rows(
        repartitioned.select(*_RANGE_KEY, "stop", "first_offset", "folder"),
        _iter_range_records,
        _RANGE_RECORD_SCHEMA,
    )


def _iter_range_records(ranges: Iterator[list]) -> Iterator[tuple]:
    get_folder = cache(Folder)
    for replica, archive, start, stop, first_offset, root in ranges:
        with get_folder(root).open(archive) as file:
            reader = WarcReader(file, archive)
            for record in reader.records(
                reader.find_record(start) if first_offset is None else first_offset,
                stop,
            ):
                yield replica, archive, *record, start


def _iter_content_records(archives: Iterator[list]) -> Iterator[tuple]:
    for replica, archive, content in archives:
        if content is not None:
            for record in WarcReader(pa.BufferReader(content), archive).records(
                0, len(content)
            ):
                yield replica, archive, *record


def _flat_map_rows(
    df: DataFrame,
    expand: Callable[[Iterator[list]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    return map_batches(
        df, partial(_flat_map_batches, expand, schema), from_arrow_schema(schema)
    )


def _flat_map_batches(
    expand: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for chunk in batched(expand(rows), _RECORDS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)
