"""Small synthetic corpora and edge-case inputs that every operator must handle."""

import random

import duckdb

from tests.helpers import assert_same_rows
from trailmart.llm.tables import DOCUMENTS

# Column names that collide with operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "Size",
    "words",
    "key",
    "n_lines",
    "component_id",
    "start",
    "host",
    "a.b",
    "offset",
]


def generate_text(seed, num_words, vocab_size=5000):
    """Generate deterministic text made of synthetic lowercase words."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(num_words))


def word(word_id):
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in f"{word_id:03}")


def mutate_text(text, seed, num_changes):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_df(spark, rows, schema):
    """Create a cached DataFrame with three partitions and extra columns with conflicting names."""
    return with_conflicting_columns(
        spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    ).cache()


def texts(spark, rows):
    """Create a documents DataFrame from (id, text) pairs."""
    return make_df(spark, list(rows), "doc_id bigint, text string")


def documents(spark, rows):
    """Create a DataFrame with the full documents schema from (id, text, source) triples."""
    return make_df(
        spark,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ],
        DOCUMENTS.ddl(),
    )


def assert_matches_corpus_sql(actual, data_dir, query):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(query)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
