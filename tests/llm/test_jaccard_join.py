import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    mutate_text,
    generate_text,
    texts,
)
from trailmart.llm import queries, queries_sql
from trailmart.llm.jaccard_join import find_similarity_groups, choose_size_boundary
from trailmart.llm.jaccard_tiles import link_tiles


def brute_force_groups(rows, threshold=Fraction(3, 4), width=5):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return (
            {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
            if words
            else set()
        )

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows if doc_id is not None}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if components[id_a] != components[id_b] and len(
            set_a & set_b
        ) >= threshold * len(set_a | set_b):
            min_label, max_label = sorted([components[id_a], components[id_b]])
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    component_sizes = Counter(components.values())
    return [
        (
            doc_id,
            len(shingles),
            components.get(doc_id),
            component_sizes.get(components.get(doc_id)),
        )
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicate_corpus():
    """Build a corpus with near duplicates of varying lengths on both sides of the similarity threshold.

    It also includes a chain of overlapping excerpts and documents that share a passage.
    """
    rng, corpus = random.Random(1), []
    for seed, length in enumerate([5, 6, 7, 8, 9, 11, 14, 20, 30, 45, 70, 120]):
        text = generate_text(seed, length)
        corpus += [text, text.upper(), f"{text} tail", f"head {text} tail"]
        corpus += [
            mutate_text(text, rng.random(), rng.randint(1, 1 + length // 25))
            for _ in range(8)
        ]
    words = generate_text("chain", 200).split()
    corpus += [" ".join(words[start : start + 60]) for start in range(0, 140, 7)]
    corpus += [
        f"{generate_text('passage', 50)} {generate_text(f'own {suffix_length}', suffix_length)}"
        for suffix_length in range(30)
    ]
    rng.shuffle(corpus)
    return list(enumerate(corpus))


@pytest.mark.parametrize("boundary", [None, 1, 12, 1000])
def test_groups_match_brute_force_for_any_boundary(spark, boundary):
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        find_similarity_groups(texts(spark, rows), boundary=boundary),
        brute_force_groups(rows),
    )


def test_finds_matches_across_blocks_of_large_candidate_group(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(7, 10))))
        for doc_id in range(150)
    ]
    expected = brute_force_groups(rows, Fraction(7, 10), width=1)
    assert 20 < len({row[2] for row in expected}) < 140
    assert_same_rows(
        find_similarity_groups(
            texts(spark, rows), 0.7, 1, boundary=9, tile_shingles=40
        ),
        expected,
    )


def test_edge_cases(spark):
    long_text = generate_text("long", 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "One  two"),
        (5, "one\ttwo\n"),
        (6, "one\u00a0two"),
        (None, "one two"),
        (7, "a b c d e f g"),
        (8, "a b c d e f g h"),
        (9, "É"),
        (10, "é"),
        *[(11, "same row")] * 2,
        (12, "é"),
        (12, "same row"),
        (4, None),
        (7, ""),
        (13, long_text),
        (-14, mutate_text(long_text, 0, 3000)),
    ]
    result_df = find_similarity_groups(texts(spark, rows))
    assert_same_rows(result_df, brute_force_groups(rows))
    components = {row.doc_id: row.component_id for row in result_df.collect()}
    assert [components[doc_id] for doc_id in (2, 5, 6, 8, 10, 11, 13, None)] == [
        2,
        4,
        6,
        7,
        10,
        10,
        -14,
        None,
    ]


def test_empty_input(spark):
    assert find_similarity_groups(texts(spark, [])).collect() == []


def test_dense_cluster_yields_spanning_tree_instead_of_all_pairs(spark):
    docs = texts(
        spark,
        [
            (doc_id, mutate_text(generate_text(0, 200), doc_id, 1))
            for doc_id in range(300)
        ],
    )
    tile_assignments_df = docs.selectExpr(
        "0L AS hub", "0 AS tile", "doc_id", "doc_id AS label"
    )
    assert link_tiles(docs, tile_assignments_df, Fraction(3, 4), 5).count() == 299


def test_size_boundary_increases_with_posting_list_length(spark):
    def get_boundary(levels):
        sizes_df = spark.range(1, 200).selectExpr(
            "int(id) AS size", f"{levels} AS levels"
        )
        return choose_size_boundary(sizes_df, Fraction(3, 4))

    assert get_boundary(0) < get_boundary(1) < get_boundary(3) < 200


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_corpus_sql(result_df, sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
