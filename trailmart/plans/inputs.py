"""Input loading and setup helpers for queries that use a warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailmart.clickstream import Clickstream
from trailmart.marts.definitions import Mart
from trailmart.marts.rebuild import rebuild_marts, refresh_marts
from trailmart.schemas import BUCKET_OBJECTS
from trailmart.sources.bucket import read_folder
from trailmart.sources.tables import read_table
from trailmart.storage.warehouse import Warehouse


def bucket(
    spark: SparkSession, data_dir: str, bucket_dir: str | None = None
) -> DataFrame:
    """Read bucket objects from the zip files in ``bucket_dir`` if provided, otherwise from the bucket table."""
    return (
        read_folder(spark, bucket_dir)
        if bucket_dir
        else read_table(spark, data_dir, BUCKET_OBJECTS)
    )


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Return the warehouse, initializing its raw tables from ``data_dir`` if it has none."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.raw.exists:
        warehouse.raw.adopt(data_dir)
    return warehouse


def read_raw_tables(warehouse: Warehouse, data_dir: str) -> Clickstream:
    """Read a snapshot of the warehouse's raw tables, falling back to ``data_dir`` if it has none."""
    return (
        warehouse.raw.snapshot()
        if warehouse.raw.exists
        else Clickstream.from_folder(warehouse.spark, data_dir)
    )


def build_marts(warehouse: Warehouse, data_dir: str, marts: Sequence[Mart]) -> None:
    """Rebuild marts, preferring the warehouse's raw tables over ``data_dir`` so that ingested data is not lost."""
    if warehouse.raw.exists:
        refresh_marts(warehouse, marts)
    else:
        rebuild_marts(warehouse, read_raw_tables(warehouse, data_dir), marts=marts)


def build_missing_marts(
    warehouse: Warehouse, data_dir: str, marts: Sequence[Mart]
) -> None:
    build_marts(
        warehouse,
        data_dir,
        [mart for mart in marts if not warehouse.table(mart).exists],
    )
