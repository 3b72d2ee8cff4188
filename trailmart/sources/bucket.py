"""Read the collectors' landing bucket as one row per object (see ``schemas.BUCKET_OBJECTS``)."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when

from trailmart.functions.object_keys import file_date, has_date_parts
from trailmart.sources.folders import list_files
from trailmart.storage.files import Files


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of file dates. The range is empty if ``start`` is after ``end``."""

    start: date = date.min
    end: date = date.max

    @classmethod
    def parse(cls, start_date: str, end_date: str) -> DateRange:
        return cls(parse_date(start_date), parse_date(end_date))


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root``, keyed by relative path.

    Rows have a ``folder`` column instead of ``content``; each file is opened by the task that unzips it.
    """
    files = Files(spark, root)
    if not files.exists(root):
        raise FileNotFoundError(f"there is no bucket at {root}")
    return list_files(spark, files.qualified(root)).withColumn(
        "folder", lit(files.qualified(root))
    )


def list_objects(objects_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Return object metadata with ``file_date`` and a ``status`` of 'selected' or the reason for exclusion."""
    status = (
        when(~has_date_parts("object_key"), "undated")
        .when(isnull("file_date"), "bad_date")
        .when(
            expr(
                f"file_date BETWEEN date'{date_range.start}' AND date'{date_range.end}'"
            ),
            "selected",
        )
        .otherwise("out_of_range")
    )
    return (
        objects_df.drop("content")
        .withColumn("file_date", file_date("object_key"))
        .withColumn("status", status)
    )


def parse_date(text: str) -> date:
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII)
    if match is None:
        raise ValueError(f"{text!r} is not written as year-month-day")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date") from error
