"""Queries that run the operators with production settings on a directory of Parquet input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from trailmart.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    packing,
    top_k,
    toxicity,
)
from trailmart.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    literal_table,
)
from trailmart.llm.url_filter import RULES, filter_urls
from trailmart.sources.tables import read_table

BOILERPLATE_MIN_DOCUMENTS = 10
TOXICITY_THRESHOLD = 0.5
WINDOW_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and the SHA-256 digest of the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, DOCUMENTS), BOILERPLATE_MIN_DOCUMENTS
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all license notices found in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, DOCUMENTS))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with a quarter of the documents held out."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    held_out = _in_fold(2, of=4)
    predicted = language_id.identify_languages(
        documents, language_id.fit_language_model(documents.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, verbatim or with different numbers, names or units."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, BENCHMARK)
    )
    return decontamination.flag_contamination(documents, leaks)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``URL_RULES`` for each page, taking its URL aliases into account."""
    return filter_urls(
        read_table(spark, data_dir, PAGES), literal_table(spark, RULES, URL_RULES)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, after quantising to steps of 1/256."""
    quantise_sql = "transform(embedding, x -> if(abs(x) < 1e15, floor(256 * x), 256 * x)) AS embedding"
    vectors = read_table(spark, data_dir, EMBEDDINGS).selectExpr("vec_id", quantise_sql)
    neighbours = top_k.top_k_join(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
    return neighbours.withColumn("score", col("score").try_cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join.find_similarity_groups(read_table(spark, data_dir, DOCUMENTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A fifth of the labels are held out from training."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_from_labels(
        documents, read_table(spark, data_dir, LABELS).filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "spans"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training windows, with a checksum of its token ids."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    pieces = packing.pack_documents(
        documents,
        tokenizer_file or default_tokenizer(),
        END_OF_DOCUMENT_ID,
        WINDOW_TOKENS,
    )
    metadata_cols = ["doc_tokens", "sequence_id", "offset", "source"]
    return pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *metadata_cols
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
