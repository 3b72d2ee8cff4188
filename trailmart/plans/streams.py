"""Queries that run the streaming jobs over the full tables in ``data_dir``.

Each query replays its input in several micro-batches, stopping and resuming the job between them, and returns
the job's final stored output. To run a job on live input, pass the stream to its ``start`` method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from trailmart.clickstream import Clickstream
from trailmart.plans.inputs import bootstrap_warehouse, bucket
from trailmart.schemas import BROWSER, LOCATION, SOURCE_FILE
from trailmart.storage.warehouse import Warehouse
from trailmart.streaming import activity, ingest, marts
from trailmart.streaming.replay import batch_by_file, batch_by_file_date, replay


def stream_load_objects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest streamed objects, then count rows and distinct IDs per table and file (event IDs, else click IDs)."""
    warehouse = bootstrap_warehouse(spark, data_dir, warehouse_dir)
    replay(
        ingest.ObjectLoader(warehouse),
        bucket(spark, data_dir),
        delivery=batch_by_file("object_key"),
    )
    return (
        warehouse.raw.snapshot()
        .all_rows()
        .withColumn(
            "id",
            expr(
                f"if(raw_table IN ('{BROWSER.name}', '{LOCATION.name}'), event_id, click_id)"
            ),
        )
        .groupBy("raw_table", SOURCE_FILE)
        .agg(count("*").alias("row_count"), count_distinct("id").alias("id_count"))
    )


def stream_browser_device_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the events mart from the browser stream."""
    raw = Clickstream.from_folder(spark, data_dir)
    job = marts.EventsMartStream(Warehouse(spark, warehouse_dir), raw)
    replay(job, raw.browser, delivery=batch_by_file())
    return job.result()


def stream_leading_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the mart of pages leading to purchases, attributing pending views when the user's purchase arrives."""
    raw = Clickstream.from_folder(spark, data_dir)
    job = marts.LeadingPagesStream(Warehouse(spark, warehouse_dir), raw)
    replay(job, raw.browser, delivery=batch_by_file())
    return job.result()


def stream_campaign_purchases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the campaign mart from separate browser and location streams."""
    raw = Clickstream.from_folder(spark, data_dir)
    job = marts.CampaignPurchasesStream(Warehouse(spark, warehouse_dir))
    replay(job, raw.browser, raw.location, delivery=batch_by_file())
    return job.result()


def stream_source_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update exact distinct user counts per hour and source from the browser stream."""
    raw = Clickstream.from_folder(spark, data_dir)
    job = marts.SourceUsersStream(Warehouse(spark, warehouse_dir), raw)
    replay(job, raw.browser, delivery=batch_by_file())
    return job.result()


def stream_region_buyers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update buyers per hour and region from the geo stream, which may change a click's region."""
    raw = Clickstream.from_folder(spark, data_dir)
    job = marts.RegionBuyersStream(Warehouse(spark, warehouse_dir), raw)
    replay(job, raw.geo, delivery=batch_by_file())
    return job.result()


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate browser events, regardless of how often or how late they are redelivered."""
    raw = Clickstream.from_folder(spark, data_dir)
    job = ingest.EventDeduplicator(Warehouse(spark, warehouse_dir))
    replay(job, raw.browser, delivery=batch_by_file())
    return job.result()


def stream_click_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each click's events, merging two sessions when a late event bridges the gap between them."""
    raw = Clickstream.from_folder(spark, data_dir)
    job = activity.ClickSessionsJob(Warehouse(spark, warehouse_dir))
    replay(job, raw.browser, delivery=batch_by_file())
    return job.result()


def stream_trending_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the five most viewed product pages over a one-hour window that slides every fifteen minutes."""
    raw = Clickstream.from_folder(spark, data_dir)
    job = activity.TrendingProductsJob(Warehouse(spark, warehouse_dir), raw)
    replay(job, raw.browser, delivery=batch_by_file())
    return job.result()


def stream_close_hours(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days_per_delivery: int = 1,
) -> DataFrame:
    """Count on-time and late rows per hour, finalizing each hour after a two-hour grace period."""
    raw = Clickstream.from_folder(spark, data_dir)
    job = activity.HourlyCountFinalizer(Warehouse(spark, warehouse_dir))
    replay(job, raw.browser, delivery=batch_by_file_date(days_per_delivery))
    job.finish()
    return job.result()
