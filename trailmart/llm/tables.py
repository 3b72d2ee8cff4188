"""Fixed schemas for the corpus tables, and a helper for building small configuration tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from trailmart.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = TableSpec("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})


def literal_table(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so reading it does not start a Python worker."""
    values = [struct(*map(lit, row)).cast(f"struct<{spec.ddl()}>") for row in rows]
    return (
        spark.range(1, numPartitions=1).select(inline(array(*values)))
        if values
        else spec.empty(spark)
    )
