import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import assert_matches_corpus_sql, generate_text, texts
from trailmart.llm import queries, queries_sql
from trailmart.llm.line_dedup import build_line_index, drop_repeated_lines
from trailmart.llm.perfect_hash import CountTable, PerfectHash


def random_keys(count, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, (count, 2), np.uint64)


@pytest.mark.parametrize("count", [0, 1, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = random_keys(count)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 256


def test_count_table_returns_stored_counts_and_zero_for_unknown_keys():
    keys = random_keys(5000)
    counts = np.arange(1, 5001)
    table = CountTable(**CountTable.pack(keys, counts))
    assert (table.counts(keys) == counts).all()
    assert not table.counts(random_keys(5000, seed=1)).any()


def test_drops_repeated_lines_and_handles_edge_cases(spark, either_size):
    long_text = "\n".join(generate_text(seed, 8) for seed in range(40_000))
    rows = [
        (1, "Menu\nfirst\n\nÉ"),
        (2, " \tMENU\r\nsecond\n\né"),
        (3, "menu\nmenu\n\né\n"),
        (4, "twice\ntwice\ntwice"),
        (5, "twice\n\u00a0menu"),
        (6, None),
        (7, ""),
        (None, "menu"),
        *[(8, "copy")] * 3,
        (9, f"{long_text}\nmenu"),
    ]
    expected = [
        (1, "first\n\nÉ", 4, 1),
        (2, "second\n\né", 4, 1),
        (3, "\né\n", 5, 2),
        (4, "twice\ntwice\ntwice", 3, 0),
        (5, "twice\n\u00a0menu", 2, 0),
        (6, None, 1, 0),
        (7, "", 1, 0),
        (None, "", 1, 1),
        *[(8, "", 1, 1)] * 3,
        (9, long_text, 40_001, 1),
    ]
    assert_same_rows(
        drop_repeated_lines(texts(spark, rows), 3, ["doc_id", "n_lines"]), expected
    )


def test_sharded_index_is_reusable_across_documents_and_thresholds(spark, either_size):
    docs = texts(
        spark,
        [
            (doc_id, "\n".join(f"in {count}" for count in range(doc_id + 1, 41)))
            for doc_id in range(40)
        ],
    )
    index = build_line_index(docs, shard_keys=8)
    assert index.shard_count == 5
    new_docs = texts(spark, [(0, "in 1\nin 2\nin 29\nin 30\nunknown")])
    assert drop_repeated_lines(new_docs, 2, index=index).first().text == "in 1\nunknown"
    assert (
        drop_repeated_lines(new_docs, 30, index=index).first().text
        == "in 1\nin 2\nin 29\nunknown"
    )


def test_empty_input(spark, either_size):
    assert drop_repeated_lines(texts(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.deduplicated_lines(spark, sample_dir),
        sample_dir,
        queries_sql.DEDUPLICATED_LINES,
    )
