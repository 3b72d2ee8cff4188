"""CSV exports whose values round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailmart.storage.versions import Versions

# RFC 4180 quoting with no whitespace trimming. Null is an empty field, and an empty string is a pair of quotes.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvExport:
    """A single-file CSV export. Each write atomically replaces the previous export."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def write(self, df: DataFrame) -> None:
        """Export aggregated rows. They are computed in parallel; only the write runs in a single task."""
        with self.versions.commit(full=True) as version:
            df.repartition(1).write.options(**CSV_OPTIONS).csv(version.path)

    @property
    def file(self) -> str:
        """The path of the current export."""
        committed = self.versions.committed()
        if not committed:
            raise FileNotFoundError(
                f"nothing has been exported to {self.versions.root}"
            )
        (name,) = self.versions.files.names(committed[-1].path)
        return f"{committed[-1].path}/{name}"

    def read(self, schema: StructType) -> DataFrame:
        # The reader parses any field equal to nullValue as null, so use a sentinel that does not occur in the data.
        options = {
            **CSV_OPTIONS,
            "multiLine": "true",
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        return self.spark.read.schema(schema).options(**options).csv(self.file)
