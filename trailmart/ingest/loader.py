"""Load bucket objects into the raw tables in independently committed batches.

An object counts as processed once the ledger has an entry with its key, size and upload time, whether it loaded
or failed. Processed objects are skipped, so reruns are idempotent and a restart resumes where the
last run stopped.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from trailmart.ingest.parsing import object_outcomes, parse_objects
from trailmart.schemas import TableSpec
from trailmart.sources.bucket import DateRange, list_objects
from trailmart.storage.raw_store import RawStore
from trailmart.storage.scratch import materialize, scratch_scope
from trailmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Also caps the key list that is broadcast to select a batch's objects.
OBJECTS_PER_BATCH = 50_000
# A batch also ends once it reaches this many bytes, which limits reprocessing after an interruption.
BYTES_PER_BATCH = 256 << 30

# ``status`` is 'loaded' or 'failed' for a selected object, otherwise 'out_of_range', 'undated' or 'bad_date'.
LOAD_REPORT = TableSpec(
    "load_report",
    {
        "object_key": "string",
        "file_date": "date",
        "status": "string",
        "reason": "string",
        "bad_lines": "bigint",
        "rows_loaded": "bigint",
        "ignored_members": "array<string>",
    },
    key=("object_key",),
)

IDENTITY = ["object_key", "last_modified", "size_bytes"]
_PROBLEMS_NAMED = 20


class LoadRejected(RuntimeError):
    """Raised when a strict load encounters a key with an invalid date or an object that failed to load."""


def load_date_range(
    warehouse: Warehouse,
    objects: DataFrame,
    date_range: DateRange,
    *,
    strict: bool = False,
    force: bool = False,
    batch_size: int = OBJECTS_PER_BATCH,
) -> DataFrame:
    """Load objects with a file date in ``date_range``, then write and return a report covering all objects.

    With ``strict``, invalid dates and failed objects raise ``LoadRejected`` after valid objects are committed.
    With ``force``, previously processed objects are reloaded.
    """
    report = load_listing(
        warehouse,
        objects,
        list_objects(objects, date_range),
        force=force,
        batch_size=batch_size,
    )
    if strict:
        rejected_rows = (
            report.filter("status IN ('bad_date', 'failed')")
            .orderBy("object_key")
            .take(_PROBLEMS_NAMED)
        )
        if rejected_rows:
            details = ", ".join(
                f"{row.object_key} ({row.reason or row.status})"
                for row in rejected_rows
            )
            raise LoadRejected(
                f"see table {LOAD_REPORT.name} for all rejected objects, among them {details}"
            )
    return report


def load_listing(
    warehouse: Warehouse,
    objects: DataFrame,
    listing: DataFrame,
    *,
    force: bool = False,
    batch_size: int = OBJECTS_PER_BATCH,
) -> DataFrame:
    """Load the objects that ``listing`` marks as selected, then write and return the report."""
    load_selected(warehouse.raw, objects, listing, force=force, batch_size=batch_size)
    table = warehouse.table(LOAD_REPORT)
    table.overwrite(load_report(warehouse.raw, listing))
    return table.read()


def load_selected(
    store: RawStore,
    objects: DataFrame,
    listing: DataFrame,
    *,
    force: bool = False,
    batch_size: int = OBJECTS_PER_BATCH,
) -> None:
    """Run ``load_batches`` to completion."""
    with scratch_scope():
        for count in load_batches(
            store, objects, listing, force=force, batch_size=batch_size
        ):
            log.info("committed a batch of %d objects", count)


def load_batches(
    store: RawStore,
    objects: DataFrame,
    listing: DataFrame,
    *,
    force: bool = False,
    batch_size: int = OBJECTS_PER_BATCH,
) -> Iterator[int]:
    """Load the selected, unprocessed objects in key order, yielding each committed batch's object count."""
    if not 0 < batch_size <= OBJECTS_PER_BATCH:
        raise ValueError(f"batch_size must be between 1 and {OBJECTS_PER_BATCH}")
    selected = listing.filter("status = 'selected'").select(*IDENTITY)
    remaining = pending = materialize(
        selected if force else get_pending_objects(store, selected)
    )
    bytes_before = F.sum("size_bytes").over(
        Window.orderBy("object_key").rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_count = pending.count()
    while remaining_count > 0:
        batch = (
            remaining.orderBy("object_key")
            .limit(batch_size)
            .withColumn("bytes_before", bytes_before)
        )
        batch = batch.filter(f"coalesce(bytes_before, 0) < {BYTES_PER_BATCH}").drop(
            "bytes_before"
        )
        count, first_key, last_key = batch.selectExpr(
            "count(*)", "min(object_key)", "max(object_key)"
        ).first()
        if not count:
            return
        # The key range predicate is pushed down to the scan to prune files and row groups.
        _load_batch(
            store, objects.filter(col("object_key").between(first_key, last_key)), batch
        )
        remaining = pending.filter(col("object_key") > last_key)
        remaining_count = remaining_count - count
        yield count


def get_pending_objects(store: RawStore, objects: DataFrame) -> DataFrame:
    """Return the objects whose current version has no recorded load attempt."""
    return objects.join(store.latest_entries(), IDENTITY, "left_anti")


def load_report(store: RawStore, listing: DataFrame) -> DataFrame:
    """Return the load status of every listed object, including those processed by earlier runs."""
    entries = store.latest_entries().withColumnsRenamed(
        {"object_key": "entry_key", "status": "outcome"}
    )
    return listing.join(
        entries, expr("object_key = entry_key AND status = 'selected'"), "left"
    ).selectExpr(
        "object_key",
        "file_date",
        "coalesce(outcome, status) AS status",
        "reason",
        "bad_lines",
        "if(outcome = 'loaded', aggregate(map_values(line_counts), 0L, (sum, lines) -> sum + lines), 0) AS rows_loaded",
        "ignored_members",
    )


def _load_batch(store: RawStore, objects: DataFrame, batch: DataFrame) -> None:
    records = parse_objects(
        objects.join(broadcast(batch), IDENTITY, "left_semi"), sizes=batch
    )
    store.add_load(
        records,
        lambda parse_metadata: object_outcomes(parse_metadata).join(
            batch, "object_key"
        ),
    )
