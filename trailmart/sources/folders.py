"""List and open files from Spark tasks.

Spark's own file index hides names that start with '_' or '.', never scans empty files, and holds every path in
one process. Object keys are arbitrary, so the bucket is listed breadth-first with Arrow's file systems instead.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from trailmart.operators.grouping import union_all
from trailmart.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "last_modified": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_file": pa.bool_(),
    }
)


class Folder:
    """A directory at a fully qualified Hadoop path, such as ``file:/data`` or ``s3a://bucket/events``."""

    def __init__(self, root: str):
        scheme, authority, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", root, re.DOTALL
        ).groups("")
        self._system, base_path = fs.FileSystem.from_uri(
            f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
        )
        self._prefix = f"{base_path.rstrip('/')}{path.rstrip('/')}/"

    def entries(self, key: str) -> Iterator[tuple]:
        """Yield the direct children of the subdirectory ``key``. An empty key lists the root."""
        for info in self._system.get_file_info(fs.FileSelector(self._prefix + key)):
            if info.type in (fs.FileType.File, fs.FileType.Directory):
                yield info.path.removeprefix(self._prefix), (
                    info.mtime_ns or 0
                ) // 1000, info.size, info.is_file

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(self._prefix + key)

    def read(self, key: str) -> bytes:
        with self.open(key) as file:
            return file.read()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` with ``object_key`` (the relative path), ``last_modified`` and ``size_bytes``."""
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    level_dfs = []
    dirs_df = spark.sql("SELECT '' AS object_key")
    while dir_count := dirs_df.count():
        repartitioned_df = dirs_df.repartition(
            min(dir_count, spark.sparkContext.defaultParallelism), "object_key"
        )
        level_dfs.append(
            materialize(
                repartitioned_df.mapInArrow(partial(_list_batches, root), schema)
            )
        )
        dirs_df = level_dfs[-1].where("NOT is_file").select("object_key")
    return union_all(level_dfs).where("is_file").drop("is_file")


def _list_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    entries = (
        entry
        for batch in batches
        for key in batch["object_key"].to_pylist()
        for entry in folder.entries(key)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), _ENTRY_SCHEMA)
