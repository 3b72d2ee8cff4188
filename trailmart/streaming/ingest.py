"""Streaming ingestion of bucket objects and deduplication of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailmart.ingest.loader import LOAD_REPORT, load_report, load_selected
from trailmart.operators.copies import deduplicate_within_batches
from trailmart.operators.grouping import latest_row_per_key
from trailmart.schemas import BROWSER
from trailmart.sources.bucket import DateRange, list_objects, read_folder
from trailmart.storage.scratch import materialize, scratch_scope
from trailmart.storage.warehouse import Warehouse
from trailmart.streaming.job import StreamJob


class ObjectLoader(StreamJob):
    """Loads a stream of bucket objects into the warehouse's raw tables, accepting any valid file date.

    The load ledger makes batch retries idempotent. The raw tables support only a single writer, so this job must
    run instead of the daily load, not alongside it.
    """

    name = "object_loader"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.store = warehouse.raw
        self.report = self.home.table(LOAD_REPORT)

    def writer(self, objects: DataFrame) -> DataStreamWriter:
        return objects.writeStream.foreachBatch(self.update)

    def update(self, objects: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            listing = latest_row_per_key(
                list_objects(objects, DateRange()), "object_key", "last_modified"
            )
            listing = materialize(listing, self.spark)
            load_selected(self.store, objects, listing)
            self.report.upsert(load_report(self.store, listing), batch_id)

    def result(self) -> DataFrame:
        """Return the load report for all objects received so far."""
        return self.report.read()


class FolderWatcher(ObjectLoader):
    """Polls a bucket directory on every trigger and loads object versions that are not yet in the ledger.

    Spark's built-in file source would miss overwritten files, empty files and names that start with '_' or '.'.
    """

    name = "folder_watcher"

    def __init__(self, warehouse: Warehouse, root: str):
        super().__init__(warehouse)
        self.root = root

    def watch(self, every: str) -> StreamingQuery:
        return self.start(
            self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
            every=every,
        )

    def writer(self, trigger_stream: DataFrame) -> DataStreamWriter:
        return trigger_stream.writeStream.foreachBatch(
            lambda _, batch_id: self.look(batch_id)
        )

    def look(self, batch_id: int) -> None:
        with scratch_scope():
            objects = read_folder(self.spark, self.root)
            listing = list_objects(objects, DateRange())
            load_selected(self.store, objects, listing)
            self.report.replace_groups(
                listing.select("object_key"), load_report(self.store, listing), batch_id
            )


class EventDeduplicator(StreamJob):
    """Appends the first browser row for each event ID to a table, dropping duplicates however late they arrive."""

    name = "event_deduplicator"

    def writer(self, browser: DataFrame) -> DataStreamWriter:
        events = deduplicate_within_batches(
            browser.filter("event_id IS NOT NULL"), ["event_id"]
        )
        deduplicated = events.select(*BROWSER.columns).dropDuplicates(["event_id"])
        return deduplicated.writeStream.format("parquet").option("path", self._folder)

    def result(self) -> DataFrame:
        non_key_columns = [column for column in BROWSER.columns if column != "event_id"]
        return BROWSER.read(self.spark, self._folder).select(
            "event_id", *non_key_columns
        )

    @property
    def _folder(self) -> str:
        return f"{self.home.root}/events"
