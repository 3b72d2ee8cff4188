"""Warehouse directory layout for all job output."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from trailmart.schemas import TableSpec
from trailmart.storage.csv_export import CsvExport
from trailmart.storage.files import Files
from trailmart.storage.raw_store import RawStore
from trailmart.storage.scratch import create_temp_dir
from trailmart.storage.table import Table
from trailmart.storage.versions import Versions


class Warehouse:
    """Provides access to the raw tables, marts, streaming state, models and exports under ``root``.

    If ``root`` is omitted, a temporary warehouse is created in the cluster's shared checkpoint directory and lasts
    until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_temp_dir(spark, "warehouse")).rstrip("/")
        self._tables: dict[tuple[TableSpec, str | None], Table] = {}

    @cached_property
    def raw(self) -> RawStore:
        return RawStore(self.spark, f"{self.root}/raw")

    def table(self, spec: TableSpec, by_day: str | None = None) -> Table:
        """Return a table handle. Handles are reused because they cache commit metadata."""
        if (spec, by_day) not in self._tables:
            self._tables[spec, by_day] = Table(
                self.spark, f"{self.root}/tables/{spec.name}", spec, by_day
            )
        return self._tables[spec, by_day]

    def export(self, name: str) -> CsvExport:
        return CsvExport(self.spark, f"{self.root}/exports/{name}")

    def model(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.root}/models/{name}")

    def for_stream(self, name: str) -> Warehouse:
        """Return a nested warehouse that isolates a stream's tables from the daily run and other streams."""
        return Warehouse(self.spark, f"{self.root}/streams/{name}")

    def superseded_paths(self) -> list[str]:
        """Return the paths no longer needed by any table. Deleting them is left to a retention job."""
        files = Files(self.spark, self.root)
        roots = [f"{self.root}/raw"]
        for parent_dir in (
            f"{self.root}/tables",
            f"{self.root}/exports",
            f"{self.root}/models",
        ):
            roots += [f"{parent_dir}/{name}" for name in files.names(parent_dir)]
        paths = [
            path for root in roots for path in Versions(self.spark, root).superseded()
        ]
        for stream_name in files.names(f"{self.root}/streams"):
            paths += self.for_stream(stream_name).superseded_paths()
        return paths
