"""Replay stored tables through a streaming job to backfill a new job or rebuild its tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, floor, lit, unix_date

from trailmart.functions.object_keys import file_date
from trailmart.schemas import SOURCE_FILE
from trailmart.storage.versions import Versions
from trailmart.streaming.job import StreamJob

NUM_BATCHES = 3
_UNDATED_BATCH_ID = 9_999_999


def batch_by_file(column: str = SOURCE_FILE, num_batches: int = NUM_BATCHES) -> Column:
    """Assign whole files to batches by hash, regardless of time order."""
    return expr(f"pmod(xxhash64({column}), {num_batches})")


def batch_by_file_date(days: int = 1) -> Column:
    """Group files into batches of ``days`` file dates, oldest first. Files without a valid date go last."""
    return coalesce(
        floor(unix_date(file_date(SOURCE_FILE)) / days), lit(_UNDATED_BATCH_ID)
    )


def replay(job: StreamJob, *tables: DataFrame, delivery: Column) -> None:
    """Stream every row of the tables through the job, one micro-batch per value of ``delivery``, in order.

    The job stops after each batch and resumes from its checkpoint for the next. An interrupted replay
    resumes with the remaining batches.
    """
    sources = [
        _ReplayFileSource(df, delivery, f"{job.home.root}/replay/{index}")
        for index, df in enumerate(tables)
    ]
    streams = [source.stream() for source in sources]
    pending_batches = sorted(
        {batch_number for source in sources for batch_number in source.waiting()}
    )
    if not pending_batches or any(source.delivered() for source in sources):
        job.start(*streams).awaitTermination()
    for batch_number in pending_batches:
        for source in sources:
            source.deliver(batch_number)
        job.start(*streams).awaitTermination()


class _ReplayFileSource:
    """A streaming file source that stages a table's rows and moves them to its input directory one batch at a time."""

    def __init__(self, df: DataFrame, delivery: Column, root: str):
        self._rows = df
        self._folder = f"{root}/inbox"
        staging = Versions(df.sparkSession, f"{root}/staged")
        if not staging.committed():
            with staging.commit(full=True) as version:
                df.withColumn("delivery", delivery).write.partitionBy(
                    "delivery"
                ).parquet(version.path)
        self._staged = staging.committed()[-1].path
        self._files = staging.files
        self._files.make_folder(self._folder)

    def stream(self) -> DataFrame:
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._folder)

    def waiting(self) -> list[int]:
        return [
            int(name.removeprefix("delivery="))
            for name in self._files.names(self._staged)
        ]

    def delivered(self) -> list[int]:
        return [int(name) for name in self._files.names(self._folder)]

    def deliver(self, batch_number: int) -> None:
        if batch_number in self.waiting():
            self._files.move(
                f"{self._staged}/delivery={batch_number}",
                f"{self._folder}/{batch_number}",
            )
