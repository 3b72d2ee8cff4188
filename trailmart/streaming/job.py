"""Base classes for streaming jobs.

No job sets a watermark: event timestamps are unreliable and files can arrive days late, and neither may cause rows
to be dropped. Spark's checkpoint records the input of each micro-batch, and every table records the last batch ID
it committed. A batch that is retried after a restart is therefore applied to each table exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailmart.storage.scratch import materialize, scratch_scope
from trailmart.storage.warehouse import Warehouse

STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"

# State never expires, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_DEFAULTS = {
    STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_query_start_lock = Lock()


class StreamJob(ABC):
    """Base class for a streaming job that keeps its checkpoint and tables in a dedicated warehouse directory."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.home = warehouse.for_stream(self.name)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless ``every`` sets a trigger interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.home.root}/checkpoint"
        )
        with _query_start_lock, _apply_state_store_defaults(self.spark):
            return writer.trigger(**trigger).start()


class MicroBatchJob(StreamJob):
    """Base class for a job that incrementally updates stored tables with ``foreachBatch``."""

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Should select only the columns that ``update`` needs."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, passing ``batch_id`` as the position of every write."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self.prepare(*streams).writeStream.foreachBatch(self._run_batch)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize into the job's session: stateful operators must evaluate each batch exactly once, and
        # adaptive query execution (AQE) is disabled in the streaming session.
        with scratch_scope():
            self.update(materialize(batch, self.spark), batch_id)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies the configuration when it starts."""
    # Every state partition commits files in every batch, and AQE cannot coalesce these partitions.
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    if spark.conf.get(STATE_PROVIDER_SETTING, None) is None:
        defaults |= _ROCKSDB_STATE_DEFAULTS
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
