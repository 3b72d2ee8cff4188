"""Audit replicas of WARC archives using Merkle trees.

Each leaf hashes the records that start in one offset range, in order, and each internal node hashes its children,
in order. Ranges are fixed, so a node covers the same bytes in every replica. Replicas are compared by root hash,
and only mismatched branches are traversed, level by level, down to the corrupt records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from trailmart.llm.warc import hash_records
from trailmart.operators.joins import broadcast_if_small
from trailmart.storage.scratch import materialize

LEAF_BYTES = 1 << 16
FAN_OUT = 16


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle tree levels, ordered from records up to roots.

    Each level has ``replica``, ``archive``, ``node``, ``parent`` and ``digest`` columns. A record's ``node`` is its
    offset. Each node also has the byte ``length`` and number of ``records`` in its subtree.
    """

    levels: Sequence[DataFrame]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1]


def build_forest(
    archives: DataFrame, leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT
) -> MerkleForest:
    """Build one Merkle tree per archive replica. All trees have the height required by the largest archive."""
    if leaf_bytes < 1 or fan_out < 2:
        raise ValueError("leaf_bytes must be at least 1 and fan_out at least 2")
    records = hash_records(archives).withColumnRenamed("offset", "node").distinct()
    levels = [
        materialize(
            records.selectExpr("*", f"node DIV {leaf_bytes} AS parent", "1L AS records")
        )
    ]
    max_node_id = levels[0].agg(F.max("parent")).first()[0] or 0
    children = "sort_array(collect_list(struct(node, node || ':' || hex(digest) AS entry))).entry"
    while True:
        nodes = (
            levels[-1]
            .groupBy("replica", "archive", "parent")
            .agg(
                expr(
                    f"unhex(sha2(concat_ws(' ', 'level {len(levels)}', {children}), 256)) AS digest"
                ),
                F.sum("length").alias("length"),
                F.sum("records").alias("records"),
            )
        )
        nodes = nodes.withColumnRenamed("parent", "node").selectExpr(
            "*", f"node DIV {fan_out} AS parent"
        )
        levels.append(materialize(nodes))
        if max_node_id == 0:
            return MerkleForest(levels)
        max_node_id //= fan_out


def locate_corruption(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    """Return one row per archive, replica and ``offset`` where the replica differs from the top-ranked version.

    Record versions are ranked by validity (``sound``), then by the number of replicas that hold them.
    ``status`` is ``corrupt`` if the bytes differ, ``missing`` if no record starts there, ``stray`` for invalid bytes
    that start where most replicas have no record, and ``disputed`` if the top two versions tie. Inserted or
    deleted bytes shift all subsequent records, so those are reported too.
    """
    candidates, mismatched = forest.roots, None
    for level in reversed(forest.levels):
        candidates = level.filter(col("replica").isin(*replicas))
        if mismatched is not None:
            candidates = candidates.join(
                broadcast_if_small(materialize(mismatched)),
                ["archive", "parent"],
                "left_semi",
            )
        replicas_match = (
            f"min(digest) = max(digest) AND count(*) = {len(replicas)} AS agreed"
        )
        compared = candidates.groupBy("archive", "node").agg(expr(replicas_match))
        mismatched = compared.filter("NOT agreed").selectExpr(
            "archive", "node AS parent"
        )

    versions = candidates.groupBy(
        "archive", "node", "digest", "sound", "length", "target_uri"
    ).agg(collect_set("replica").alias("holders"))
    version_expr = "struct(struct(sound, size(holders) AS votes) AS merit, digest, length, target_uri, holders)"
    status_expr = f"""
        CASE WHEN NOT best.merit.sound AND size(versions) = 1 AND 2 * best.merit.votes <= {len(replicas)}
                 THEN if(array_contains(best.holders, replica), 'stray', NULL)
             WHEN NOT array_contains(flatten(versions.holders), replica) THEN 'missing'
             WHEN exists(versions, each -> each.merit < best.merit AND array_contains(each.holders, replica))
                 THEN 'corrupt'
             WHEN get(versions, 1).merit = best.merit THEN 'disputed' END AS status
    """
    return (
        versions.groupBy("archive", "node")
        .agg(expr(f"sort_array(collect_list({version_expr}), false) AS versions"))
        .select(
            "*",
            col("versions")[0].alias("best"),
            explode(lit(list(replicas))).alias("replica"),
        )
        .selectExpr(
            "archive",
            "replica",
            status_expr,
            "node AS offset",
            "best.length",
            "best.target_uri",
            "if(status IN ('missing', 'corrupt'), array_min(best.holders), NULL) AS repair_from",
        )
        .filter("status IS NOT NULL")
    )


def audit_replicas(
    archives: DataFrame,
    replicas: Sequence[str],
    leaf_bytes: int = LEAF_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compare the given replicas and locate corruption. ``archives`` uses the input schema of ``hash_records``.

    Returns the ``root`` hash and number of ``records`` per archive and replica, as either one row with ``status``
    ``intact`` or one row per finding from ``locate_corruption``.

    Null content means an absent file; all records of an absent or empty file are reported missing. Null names are
    treated as empty. Identical rows are deduplicated, but different contents under one name are all compared. Tied
    versions are disputed. Records may have any length. Other columns are ignored, and empty input yields no rows.
    """
    replicas = sorted(set(replicas))
    if not replicas:
        raise ValueError("name at least one replica")
    forest = build_forest(archives, leaf_bytes, fan_out)
    expected = (
        forest.roots.select("archive")
        .distinct()
        .withColumn("replica", explode(lit(replicas)))
    )
    roots = forest.roots.selectExpr(
        "archive", "replica", "lower(hex(digest)) AS root", "records"
    )
    join_keys = ["archive", "replica"]
    audited = expected.join(roots, join_keys, "left").join(
        locate_corruption(forest, replicas), join_keys, "left"
    )
    return audited.fillna({"status": "intact", "records": 0})
