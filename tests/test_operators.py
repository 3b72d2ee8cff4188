"""Test the operators against reference implementations on heavily skewed input."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, lead

from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    largest_partition_share,
    settings,
)
from trailmart.operators import cooccurrence, flow
from trailmart.operators.components import connected_components
from trailmart.operators.grouping import first_row_per_key
from trailmart.operators.joins import bloom_filter
from trailmart.operators.ordered import (
    with_lag_lead,
    with_row_number,
    with_running_sums,
)
from trailmart.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    find_hot_keys,
    lookup_join,
    lookup_join_stored,
)
from trailmart.storage.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows share one hot key and another 20% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 < 2 THEN NULL ELSE string(id % 211) END AS key"
    return spark.range(2000).selectExpr(
        key_expr, "hash(id) AS time", "id", "nullif(id % 7, 0) AS value"
    )


@pytest.mark.parametrize(
    ("how", "nulls_match"), [("inner", False), ("left", False), ("inner", True)]
)
def test_lookup_join_matches_standard_join_and_distributes_hot_key(
    spark, skewed, how, nulls_match
):
    labels = {"hot": "a", None: "b", "7": "c", "absent": "d"}
    dimension_df = spark.createDataFrame(
        list(labels.items()), "key string, label string"
    )
    joined_df = lookup_join(
        skewed.select("key", "id"),
        dimension_df,
        find_hot_keys(skewed, "key"),
        how,
        nulls_match=nulls_match,
    )
    left_join_rows = [
        (key, id, labels.get(key) if key or nulls_match else None)
        for key, _, id, _ in skewed.collect()
    ]
    assert_same_rows(
        joined_df, [row for row in left_join_rows if row[2] or how == "left"]
    )
    assert largest_partition_share(joined_df) < 0.35


def test_lookup_join_on_large_stored_table_distributes_hot_key(spark, skewed):
    joined_df = lookup_join_stored(
        skewed, materialize(skewed.select("key").distinct()), "key"
    )
    assert joined_df.count() == 1600 and largest_partition_share(joined_df) < 0.35


def test_salt_count_scales_with_key_frequency_not_cluster_size(spark):
    keys_df = spark.range(4).selectExpr("id", "xxhash64(id) AS hash")
    hot_keys = HotKeys(
        "id",
        dict(zip([row.hash for row in keys_df.collect()], [20_000, 1_000_000, 10**12])),
    )
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "20000", "spark.sql.shuffle.partitions": "60000"}
    ):
        salt_count = hot_keys.salts(spark)
    assert_same_rows(
        keys_df.select("id", salt_count), [(0, 7), (1, 210), (2, 240_000), (3, 1)]
    )


@pytest.mark.parametrize("rows", [2000, 44])
def test_lag_lead_matches_window_across_partitions_of_any_size(skewed, rows):
    skewed = skewed.filter(f"id < {rows}")
    offsets = {"back": -3, "previous": -1, "ahead": 2}
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.withColumns(
        {name: lead("value", offset).over(window) for name, offset in offsets.items()}
    )
    assert_same_rows(
        with_lag_lead(skewed, "key", ["time", "id"], "value", offsets),
        map(tuple, expected_df.collect()),
    )


def test_running_sums_match_window_across_partitions(skewed):
    order_by = [desc_nulls_first("value"), "id"]
    expected_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        with_running_sums(skewed, "key", order_by, {"total": col("id")}),
        map(tuple, expected_df.collect()),
    )


def test_tied_rows_are_distributed_across_partitions_and_numbered_consecutively(spark):
    numbered_df = with_row_number(
        spark.range(1000).selectExpr("'same' AS time"), ["time"], "position"
    )
    assert_same_rows(numbered_df, [("same", position) for position in range(1, 1001)])
    assert largest_partition_share(numbered_df.filter("position > 0")) < 0.5


def test_first_row_per_key_does_not_mix_values_from_different_rows(spark):
    expected = [("a", "x", "9", "r"), ("b", None, None, "s"), (None, "", "1", "t")]
    df = spark.createDataFrame(
        [("a", None, "1", "p"), ("a", "x", None, "q"), *expected],
        ["key", "one", "two", "rest"],
    )
    assert_same_rows(first_row_per_key(df, "key", ["one", "two"]), expected)


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("string(nullif(id, 0)) AS key")
    keys_df = df.filter("key IS NULL OR endswith(key, '77')")
    retained_keys = {row.key for row in bloom_filter(df, keys_df, "key").collect()}
    assert {row.key for row in keys_df.collect()} <= retained_keys and len(
        retained_keys
    ) < 2010


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [f"n{i}" for i in random.Random(1).sample(range(1500), 1500)]
    edges = [
        *pairwise(chain),
        *(("hub", f"leaf{i}") for i in range(700)),
        ("lone", "lone"),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert sorted(Counter(row.component for row in components).values()) == [
        1,
        701,
        1500,
    ]


def make_complete_graph(nodes, total_out_weight):
    """Return the weighted edges of a complete graph, whose nodes the solver cannot eliminate."""
    return [
        (source, target, total_out_weight / len(nodes))
        for source in nodes
        for target in nodes
    ]


FLOW_GRAPHS = {
    "loop that hardly leaks": [(0, 1, 0.999999), (1, 2, 1.0), (2, 0, 1.0), (2, 3, 0.5)],
    "chains around a mesh": [
        *((node, node + 1, 0.9) for node in range(6)),
        *make_complete_graph(range(6, 14), 0.99),
        (9, 0, 0.01),
    ],
    "no edges": [],
}
EDGES_SCHEMA = "source int, target int, weight double"


def solve_dense(edges, inflow_node):
    matrix = np.eye(40)
    for source, target, weight in edges:
        matrix[target, source] -= weight
    return np.linalg.solve(matrix, np.eye(40)[inflow_node]).tolist()


@pytest.mark.parametrize("name", FLOW_GRAPHS)
def test_flow_matches_dense_solver(spark, name):
    expected = [
        ("only", node, value)
        for node, value in enumerate(solve_dense(FLOW_GRAPHS[name], 0))
        if value
    ]
    edges_df = spark.createDataFrame([*FLOW_GRAPHS[name], (39, 0, 0.5)], EDGES_SCHEMA)
    assert_same_rows(
        flow.solve_flow(
            edges_df, spark.sql("SELECT 'only' AS system, 0 AS node, 1 AS value")
        ),
        expected,
    )


def test_flow_solves_long_chain_and_cycle(spark):
    chain_df = spark.range(9999).selectExpr(
        "id AS source", "id + 1 AS target", "1d AS weight"
    )
    cycle_df = spark.range(5000).selectExpr(
        "-1 - id", "-1 - (id + 1) % 5000", "if(id = 4999, 0.75d, 1d)"
    )
    inflow_df = spark.sql(
        "SELECT 0 AS system, explode(array(0L, -1L)) AS node, 1 AS value"
    )
    with settings(spark, dict.fromkeys(LARGE_SCALE_CONF)):
        result_df = flow.solve_flow(chain_df.union(cycle_df), inflow_df)
    assert_same_rows(
        result_df,
        [(0, node, 1.0 if node >= 0 else 4.0) for node in range(-5000, 10_000)],
    )


def test_pairwise_flow_is_solved_in_blocks_with_back_substitution(spark, monkeypatch):
    monkeypatch.setattr(flow, "SYSTEMS_PER_BLOCK", 6)
    rng = random.Random(3)
    edges = make_complete_graph(range(7), 0.5) + [
        (rng.randrange(16), rng.randrange(16), 0.1) for _ in range(30)
    ]
    pairs = sorted(
        {pair for node in range(17) for pair in [(node, node), (node, 0), (15, node)]}
    )
    expected = [
        (system, node, solve_dense(edges, system)[node]) for system, node in pairs
    ]
    pairs_df = spark.createDataFrame(pairs, "system int, node int")
    with settings(spark, dict.fromkeys(LARGE_SCALE_CONF)):
        result_df = flow.solve_pairwise_flow(
            spark.createDataFrame(edges, EDGES_SCHEMA), pairs_df
        )
    assert_same_rows(result_df, expected)


def count_shared_baskets(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return cooccurrence.count_cooccurrences(
        spark.createDataFrame(rows, "basket int, item int")
    )


def test_cooccurrence_counts_are_exact_with_multiple_large_baskets(spark):
    rng = random.Random(2)
    baskets = [
        rng.sample(range(200), size) for size in [200, 150, 150, 70] + [1, 2, 3, 8] * 40
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in baskets for item in items)
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    assert_same_rows(count_shared_baskets(spark, baskets), expected)


def test_cooccurrence_avoids_pair_explosion_for_crawler_basket(spark):
    """Enumerating every pair in the 200,000-item basket would produce about 20 billion rows."""
    assert_same_rows(
        count_shared_baskets(spark, [range(200_000), [5, 6], [6, 7], [9]]),
        [(5, 6, 2, 2, 3), (6, 7, 2, 3, 2)],
    )
