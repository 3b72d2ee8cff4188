"""Process a queue of date range backfill requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from trailmart.functions.times import parse_strict_date
from trailmart.ingest.loader import load_listing
from trailmart.operators.joins import explode_date_ranges
from trailmart.schemas import TableSpec
from trailmart.sources.bucket import DateRange, list_objects
from trailmart.storage.scratch import materialize
from trailmart.storage.warehouse import Warehouse

BACKFILL_REPORT = TableSpec(
    "backfill_report",
    {
        "request_id": "bigint",
        "status": "string",
        "objects_selected": "bigint",
        "objects_failed": "bigint",
        "rows_loaded": "bigint",
    },
    key=("request_id",),
)


def run_backfill(
    warehouse: Warehouse, objects: DataFrame, requests: DataFrame
) -> DataFrame:
    """Load each object covered by a valid request once, then write and return a per-request report.

    A request is 'invalid' if either date cannot be parsed, 'failed' if any of its objects failed, and otherwise
    'done'. Counts are computed independently for each request. Failed objects are listed in the load report.
    """
    requests = requests.select(
        "request_id",
        parse_strict_date(col("start_date")).alias("first"),
        parse_strict_date(col("end_date")).alias("last"),
    ).withColumn("valid", expr("first IS NOT NULL AND last IS NOT NULL"))
    listing = list_objects(objects, DateRange())
    exploded_requests = explode_date_ranges(
        requests.filter("valid"), col("first"), col("last"), listing.select("file_date")
    )
    request_dates = materialize(exploded_requests.select("request_id", "file_date"))

    dates_to_load = request_dates.selectExpr("file_date", "true AS wanted").distinct()
    status = expr("if(status = 'selected' AND wanted IS NULL, 'out_of_range', status)")
    report = load_listing(
        warehouse,
        objects,
        listing.join(dates_to_load, "file_date", "left").withColumn("status", status),
    )

    daily_counts = report.groupBy("file_date").agg(
        expr("count(*) AS objects_selected"),
        expr("count_if(status = 'failed') AS objects_failed"),
        expr("sum(rows_loaded) AS rows_loaded"),
    )
    count_columns = daily_counts.columns[1:]
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    request_counts = (
        request_dates.join(daily_counts, "file_date")
        .groupBy("request_id")
        .agg(*sum_exprs)
    )
    results = requests.join(request_counts, "request_id", "left").selectExpr(
        "request_id",
        "CASE WHEN NOT valid THEN 'invalid' WHEN objects_failed > 0 THEN 'failed' ELSE 'done' END AS status",
        *(f"if(valid, coalesce({name}, 0), NULL) AS {name}" for name in count_columns),
    )
    table = warehouse.table(BACKFILL_REPORT)
    table.overwrite(results)
    return table.read()
