"""Tests for erasing inactive users. All logins are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, make_object_key
from trailmart.marts.definitions import EVENTS
from trailmart.operators import joins

OLD = make_object_key(16, "a")
NEW = make_object_key(17, "a")
UNDATED = "misc/undated.zip"


def test_anti_join_keeps_bloom_filter_false_positives(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "BLOOM_WORDS", 16)
    input_df = spark.range(2000).selectExpr("string(nullif(id % 1000, 0)) AS key")
    excluded_keys_df = spark.range(1, 1000, 2).selectExpr("string(id) AS key")
    expected = [(str(n) if n else None,) for n in range(0, 1000, 2)]
    assert_same_rows(joins.anti_join(input_df, excluded_keys_df), expected * 2)
