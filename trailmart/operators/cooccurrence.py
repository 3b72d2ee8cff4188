"""Exact item co-occurrence counts, without enumerating the pairs in the largest baskets.

This uses the prefix filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006). Two items that
share two baskets still share one after each item's largest basket is excluded. A crawler that has viewed the
whole catalogue is every item's largest basket, so none of its pairs is ever generated; it is added back to
the candidate pairs from other baskets, with one lookup per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr

from trailmart.operators.skew import lookup_join_stored
from trailmart.session import get_shuffle_partitions
from trailmart.storage.scratch import materialize

# The remaining large baskets are split into tiles of about this many items, to spread pair generation across tasks.
TILE_ITEMS = 64


def count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences for the item pairs that share at least two baskets.

    ``basket_items`` is a materialized table of distinct (``basket``, ``item``). The result has ``item_a`` < ``item_b``,
    their co-occurrence count as ``shared``, and each item's total basket count as ``baskets_a`` and ``baskets_b``.
    """
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(count("*").alias("size"))
    )
    with_sizes = materialize(lookup_join_stored(basket_items, basket_sizes, "basket"))
    item_stats = materialize(
        with_sizes.groupBy("item")
        .agg(expr("count(*) AS baskets"), expr("max(struct(size, basket)) AS largest"))
        .filter("baskets >= 2")
    )
    prefixes = lookup_join_stored(
        with_sizes.filter("size >= 2"), item_stats, "item"
    ).filter("basket != largest.basket")

    def alias_item_stats(suffix: str) -> DataFrame:
        return item_stats.selectExpr(
            *(f"{column} AS {column}_{suffix}" for column in item_stats.columns)
        )

    # Only the smaller of the two excluded baskets can be shared: the other exceeds one item's largest basket.
    candidates = (
        _count_pairs(prefixes)
        .join(alias_item_stats("a"), "item_a")
        .join(alias_item_stats("b"), "item_b")
        .withColumn("basket", expr("least(largest_a, largest_b).basket"))
        .withColumn("item", expr("if(largest_a <= largest_b, item_b, item_a)"))
    )
    return (
        candidates.join(
            basket_items.selectExpr("basket", "item", "1 AS set_aside"),
            ["basket", "item"],
            "left",
        )
        .selectExpr(
            "item_a",
            "item_b",
            "shared + coalesce(set_aside, 0) AS shared",
            "baskets_a",
            "baskets_b",
        )
        .filter("shared >= 2")
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count item pairs, partitioned by basket and tile pair (including self-pairs). A small basket is a single tile."""
    num_tiles_sql = f"int(ceil(size / {TILE_ITEMS}))"
    tile_pairs = (
        basket_items.selectExpr(
            "basket",
            "item",
            f"pmod(hash(item), {num_tiles_sql}) AS tile",
            f"explode(sequence(0, {num_tiles_sql} - 1)) AS other",
        )
        .selectExpr(
            "basket",
            "item",
            "tile",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
        )
        .repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket", "low", "high"
        )
        .groupBy("basket", "low", "high")
        .agg(
            expr("collect_list(item) FILTER (WHERE tile = low) AS low_items"),
            expr("collect_list(item) FILTER (WHERE tile = high) AS high_items"),
        )
    )
    return (
        tile_pairs.withColumn("one", explode("low_items"))
        .withColumn("another", explode("high_items"))
        .filter("low != high OR one < another")
        .groupBy(
            expr("least(one, another) AS item_a"),
            expr("greatest(one, another) AS item_b"),
        )
        .agg(count("*").alias("shared"))
    )
