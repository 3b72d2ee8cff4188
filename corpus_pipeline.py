"""Preprocessing pipeline that turns crawled documents into packed training windows.

Each stage takes the previous stage's output and the input table directory. Every stage except the last
returns the ``documents`` columns and ignores extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from trailmart.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from trailmart.llm.queries import (
    BOILERPLATE_MIN_DOCUMENTS,
    END_OF_DOCUMENT_ID,
    TOXICITY_THRESHOLD,
    WINDOW_TOKENS,
    default_tokenizer,
)
from trailmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from trailmart.operators.grouping import first_row_per_key
from trailmart.operators.joins import broadcast_if_small
from trailmart.sources.tables import read_table
from trailmart.storage.scratch import materialize, new_scratch_path, scratch_scope

COLUMNS = list(DOCUMENTS.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Each row is scored on its full text, independently of its other columns.
    """
    model = toxicity.fit_from_labels(
        read_table(spark, sf_dir, DOCUMENTS), read_table(spark, sf_dir, LABELS)
    )
    return (
        toxicity.score_toxicity(docs, model, COLUMNS)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select(*COLUMNS)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more rows, and recompute ``n_chars`` for modified texts.

    Documents containing only boilerplate are dropped. Null and empty texts are unchanged, and each duplicate
    row counts toward the threshold.
    """
    cleaned_df = line_dedup.drop_repeated_lines(
        docs, BOILERPLATE_MIN_DOCUMENTS, COLUMNS
    )
    cleaned_df = cleaned_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return cleaned_df.withColumn(
        "n_chars", expr("if(n_dropped > 0, length(text), n_chars)")
    ).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    Rows with no words or a null id are not grouped and are kept. Among rows that share an id, the one
    whose text sorts first is kept.
    """
    id_counts_df = (
        jaccard_join.find_similarity_groups(docs)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates_df = broadcast_if_small(
        materialize(id_counts_df.filter("doc_id != component_id OR count > 1"))
    )
    docs = docs.select(*COLUMNS)
    repeated_id_df = docs.join(
        duplicates_df.filter("doc_id = component_id"), "doc_id", "left_semi"
    )
    return docs.join(duplicates_df, "doc_id", "left_anti").unionByName(
        first_row_per_key(repeated_id_df, "doc_id", ["text"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Each row is checked on its full text, independently of its other columns.
    """
    leaks_df = decontamination.find_leaks(docs, read_table(spark, sf_dir, BENCHMARK))
    return (
        decontamination.flag_contamination(docs, leaks_df, COLUMNS)
        .filter("NOT contaminated")
        .select(*COLUMNS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and split it into pieces that fill fixed-size windows, preserving the overall source mix.

    A null or empty text yields only the end-of-document token. A null source is treated as its own source.
    """
    return packing.pack_documents(
        docs, default_tokenizer(), END_OF_DOCUMENT_ID, WINDOW_TOKENS
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage writes Parquet to a new directory named after it, which the next stage reads. These directories are
    created under ``output_dir``, which defaults to a new path in the shared checkpoint directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs
