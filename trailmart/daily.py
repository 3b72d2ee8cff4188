"""The daily job: load a range of file dates, then rebuild the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct

from trailmart.ingest.loader import IDENTITY, load_date_range
from trailmart.marts.rebuild import refresh_marts
from trailmart.schemas import SOURCE_FILE
from trailmart.sources.bucket import DateRange, list_objects
from trailmart.storage.warehouse import Warehouse


def run_daily(
    warehouse: Warehouse,
    objects: DataFrame,
    date_range: DateRange,
    *,
    strict: bool = False,
    force: bool = False,
) -> DataFrame:
    """Load the objects in ``date_range``, rebuild all five marts, and return the load report.

    The rebuild starts only after every selected object is loaded or reported as failed. With ``strict``, an invalid
    date or a failed object raises ``LoadRejected`` instead and leaves the marts unchanged. The job is safe
    to rerun after an interruption at any point.
    """
    report = load_date_range(warehouse, objects, date_range, strict=strict, force=force)
    refresh_marts(warehouse)
    return report


def sync_bucket(
    warehouse: Warehouse, objects: DataFrame, date_range: DateRange
) -> DataFrame:
    """Call ``run_daily`` and report on each key in ``date_range`` that is in the bucket or was previously attempted.

    ``object_state`` is 'new', 'changed', 'unchanged' or 'expired', based on the ledger's sizes and upload times.
    The ``outcome`` of the first two is 'loaded' or 'failed'; the others are 'skipped' and keep their rows.
    ``rows_before`` and ``rows_after`` count the key's rows in all four raw tables.
    """

    def get_object_versions(df: DataFrame, alias: str) -> DataFrame:
        selected_objects = list_objects(df.select(*IDENTITY), date_range).filter(
            "status = 'selected'"
        )
        return selected_objects.select("object_key", struct(*IDENTITY).alias(alias))

    previous_load = warehouse.raw.latest_load
    attempted_versions = get_object_versions(
        warehouse.raw.latest_entries().filter("status != 'adopted'"), "tried"
    )
    report = run_daily(warehouse, objects, date_range)
    row_counts = (
        warehouse.raw.history(previous_load, warehouse.raw.latest_load)
        .all_rows()
        .groupBy(col(SOURCE_FILE).alias("object_key"))
        .agg(count_if("before").alias("before"), count_if("after").alias("after"))
    )
    state_sql = """CASE WHEN tried IS NULL THEN 'new' WHEN found IS NULL THEN 'expired'
                    WHEN tried = found THEN 'unchanged' ELSE 'changed' END"""
    return (
        attempted_versions.join(
            get_object_versions(objects, "found"), "object_key", "full"
        )
        .join(report, "object_key", "left")
        .join(row_counts, "object_key", "left")
        .selectExpr(
            "object_key",
            f"{state_sql} AS object_state",
            "if(object_state IN ('new', 'changed'), status, 'skipped') AS outcome",
            "coalesce(before, 0) AS rows_before",
            "coalesce(after, 0) AS rows_after",
        )
    )
