"""Test table storage, exports and materialized intermediate results."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_same_rows, settings
from trailmart.schemas import TableSpec
from trailmart.storage import table as table_module
from trailmart.storage.scratch import materialize, scratch_scope, get_scratch_root
from trailmart.storage.versions import get_active_versions

COUNTS = TableSpec(
    "counts",
    {"shop": "string", "page": "string", "views": "bigint"},
    key=("shop", "page"),
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), COUNTS.ddl())


def test_failed_overwrite_preserves_existing_data(warehouse, rows):
    table = warehouse.table(COUNTS)
    table.overwrite(rows(("a", "x", 1)))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.overwrite(
            rows(("b", "x", 1), ("b", "y", 0)).selectExpr(
                "shop", "page", "1 div views AS views"
            )
        )
    assert_same_rows(table.read(), [("a", "x", 1)])
    table.overwrite(rows())
    assert_same_rows(table.read(), [])
    assert_same_rows(snapshot_df, [("a", "x", 1)])


def test_add_counts_is_idempotent_per_position(warehouse, rows):
    table = warehouse.table(COUNTS)
    initial_rows = [("a", None, 1), (None, None, 2), ("a", "", 3), ("zero", "x", 0)]
    table.add_counts(rows(*initial_rows), 0)
    for _ in range(2):
        table.add_counts(
            rows(("a", None, 5), (None, None, -2), ("a", "", 0), ("b", "x", 1)), 1
        )
    assert_same_rows(
        table.read(), [("a", None, 6), ("a", "", 3), ("zero", "x", 0), ("b", "x", 1)]
    )
    assert_same_rows(table.read(before=1), initial_rows)
    expected_changes = [
        ("a", None, 6, "update"),
        (None, None, 0, "delete"),
        ("b", "x", 1, "insert"),
    ]
    assert_same_rows(table.changes_at(1), expected_changes)


def test_replace_groups_writes_only_changed_rows(warehouse, rows):
    table = warehouse.table(COUNTS)
    table.overwrite(
        rows(
            ("a", "same", 1),
            ("a", "old", 1),
            ("a", "more", 1),
            (None, "x", 1),
            ("b", "x", 1),
        )
    )
    new_rows = [("a", "same", 1), ("a", "more", 2), ("a", "new", 1)]
    table.replace_groups(
        rows(("a", None, 0), (None, None, 0)).select("shop"), rows(*new_rows), 0
    )
    assert_same_rows(table.read(), [*new_rows, ("b", "x", 1)])
    assert table.changes_at(0).count() == 4


def test_change_versions_are_compacted_into_full_version(warehouse, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_CHANGE_VERSIONS", 2)
    table = warehouse.table(COUNTS)
    for position in range(4):
        table.add_counts(rows(("a", "x", 1), ("a", str(position), 1)), position)
    assert_same_rows(
        table.read(),
        [("a", "x", 4), *(("a", str(position), 1) for position in range(4))],
    )
    assert_same_rows(
        table.read(before=2), [("a", "x", 2), ("a", "0", 1), ("a", "1", 1)]
    )
    superseded_paths = warehouse.superseded_paths()
    assert sorted(int(Path(path).name.split("_")[0]) for path in superseded_paths) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    assert not any(
        path in file for path in superseded_paths for file in table.read().inputFiles()
    )


def test_later_compactions_do_not_rewrite_full_version(warehouse, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_CHANGE_VERSIONS", 1)
    table = warehouse.table(COUNTS)
    for position, delta in enumerate([1, 1, 1, 1, -4, 0]):
        table.add_counts(
            rows(("a", "x", 1), *[("a", "gone", delta)][: abs(delta)]), position
        )
    assert [
        version.full for version in get_active_versions(table.versions.committed())
    ] == [True, False]
    assert_same_rows(table.read(), [("a", "x", 6)])


def test_table_without_key_is_never_fully_rewritten(warehouse, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_CHANGE_VERSIONS", 1)
    table = warehouse.table(TableSpec("log", COUNTS.columns))
    for position in range(5):
        table.append(rows(("a", "x", position)), position)
    active_versions = get_active_versions(table.versions.committed())
    assert [
        COUNTS.read(table.spark, version.path).count() for version in active_versions
    ] == [2, 2, 1]
    assert_same_rows(table.read(before=3).select("views"), [(0,), (1,), (2,)])


def test_empty_commit_marker_from_interrupted_write_is_ignored(warehouse, rows):
    table = warehouse.table(COUNTS)
    table.versions.files.create(f"{table.versions.root}/_commits/000000000")
    assert not table.exists
    table.overwrite(rows(("a", "x", 1)))
    assert_same_rows(table.read(), [("a", "x", 1)])


def test_concurrent_commit_is_rejected(warehouse, rows):
    table = warehouse.table(COUNTS)
    with pytest.raises(RuntimeError, match="another job"), table.versions.commit(
        full=True
    ):
        table.overwrite(rows(("a", "x", 1)))
    assert_same_rows(table.read(), [("a", "x", 1)])


def test_csv_export_round_trips_values_and_overwrites_previous_export(warehouse, rows):
    fragments = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é𝒳", "null", "\\N"]
    values = [None, *{"".join(parts) for parts in product(fragments, repeat=3)}]
    data = [(value, value, i) for i, value in enumerate(values)]
    export = warehouse.export("chart")
    export.write(rows(("earlier", "export", 1)))
    export.write(rows(*data))
    assert_same_rows(export.read(rows().schema), data)
    with open(urlparse(export.file).path, encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == list(COUNTS.columns)
    assert sorted(records) == sorted(
        [shop or "", page or "", str(views)] for shop, page, views in data
    )


def test_intermediates_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, rows, tmp_path
):
    (tmp_path / "not ours").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope():
            materialized_df = materialize(rows(("a", "x", 1)))
            assert all(
                Path(urlparse(file).path).is_relative_to(tmp_path)
                for file in materialized_df.inputFiles()
            )
            assert_same_rows(materialized_df, [("a", "x", 1)])
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
