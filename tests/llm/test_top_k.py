import math

import numpy as np

from tests.helpers import assert_same_rows
from tests.llm.corpus import assert_matches_corpus_sql, make_df
from trailmart.llm import queries, queries_sql
from trailmart.llm.tables import EMBEDDINGS
from trailmart.llm.top_k import route_to_groups, top_k_join


def make_embeddings_df(spark, rows):
    return make_df(spark, list(rows), EMBEDDINGS.ddl())


def brute_force_top_k(matrix, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        neighbors = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, (_, vec_id) in enumerate(neighbors, start=1)
        ]
    return results


def test_tiled_join_handles_ties_duplicates_and_varying_norms(spark, as_if_large):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-2, 3, (600, 4)) * rng.integers(0, 4, (600, 1)).astype(float)
    matrix[::3] = [1, 2, 0, -1]
    embeddings_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    result_df = top_k_join(
        embeddings_df.filter("vec_id % 5 = 0"),
        embeddings_df,
        4,
        tile_queries=16,
        tile_rows=200,
    )
    assert_same_rows(result_df, brute_force_top_k(matrix, range(0, 600, 5), 4))


def test_bounds_prevent_replication_of_distant_clusters(spark):
    rng = np.random.default_rng(1)
    matrix = 1000.0 * np.eye(8)[rng.integers(0, 8, 1600)] + rng.integers(
        -20, 21, (1600, 8)
    )
    embeddings_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    queries_df, candidates_df = route_to_groups(
        embeddings_df.filter("vec_id % 4 = 0"), embeddings_df, k=3, group_size=50
    )
    num_groups = queries_df.select("group").distinct().count()
    assert num_groups >= 8 and candidates_df.count() < 0.35 * num_groups * len(matrix)
    result_df = top_k_join(
        embeddings_df.filter("vec_id % 4 = 0"), embeddings_df, 3, tile_queries=50
    )
    assert_same_rows(result_df, brute_force_top_k(matrix, range(0, 1600, 4), 3))


def test_handles_invalid_duplicate_and_ragged_embeddings(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [None, 9.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            (1, [1.0, 2.0]),
            (2, [3.0]),
            (2, [3.0]),
            (2, [4.0]),
            (3, []),
            (4, [0.0] * 5000),
            *invalid_rows,
        ],
    )
    result_df = top_k_join(
        embeddings_df.filter("vec_id IN (1, 3, 7)"), embeddings_df, 5
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
        (3, 3, 4, 0.0),
    ]
    assert_same_rows(result_df, expected)


def test_empty_tables(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert [
        top_k_join(*inputs, 5).collect()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    ] == [[], [], []]


def test_nearest_embeddings_matches_sql(spark, large_dir):
    assert_matches_corpus_sql(
        queries.nearest_embeddings(spark, large_dir),
        large_dir,
        queries_sql.NEAREST_EMBEDDINGS,
    )
