"""Read input tables stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmart.schemas import TableSpec


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spec.read(spark, f"{data_dir}/{spec.name}.parquet")
