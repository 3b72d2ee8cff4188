"""Versioned storage for the four raw tables, where a redelivered file replaces its previously loaded rows.

Each load atomically commits one directory containing its rows, its ledger entries and tombstones for the rows
it supersedes. The cost of a load therefore depends on its input rather than on table size, and a file is
visible in either all of its tables or none. Reads scan the data and exclude tombstoned files. Only failed
or redelivered files have tombstones, and ``compact`` clears them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from trailmart.clickstream import Clickstream
from trailmart.operators.grouping import latest_row_per_key, union_with_label
from trailmart.operators.joins import broadcast_if_small
from trailmart.schemas import RAW_TABLES, SOURCE_FILE, RawTable, TableSpec
from trailmart.sources.tables import read_table
from trailmart.storage.files import Files
from trailmart.storage.versions import (
    NO_POSITION,
    Version,
    Versions,
    get_active_versions,
)

# One entry per object and load. ``status`` is 'loaded', 'failed' or 'adopted'; ``line_counts`` holds the
# line count for each raw table that the object has members for, even if that count is zero.
LEDGER = TableSpec(
    "ledger",
    {
        "object_key": "string",
        "load": "int",
        "last_modified": "timestamp_ntz",
        "size_bytes": "bigint",
        "status": "string",
        "reason": "string",
        "bad_lines": "bigint",
        "ignored_members": "array<string>",
        "line_counts": "map<string, bigint>",
    },
    key=("object_key", "load"),
)

TOMBSTONES = TableSpec(
    "withdrawn",
    {
        "raw_table": "string",
        SOURCE_FILE: "string",
        "load": "int",
        "withdrawn_by": "int",
    },
)

ERASURE_REPORT = TableSpec(
    "erasure_report",
    {
        "raw_table": "string",
        SOURCE_FILE: "string",
        "rows_erased": "bigint",
        "rows_kept": "bigint",
    },
)

BOOTSTRAP_LOAD = 0
_BOOTSTRAP_SOURCE_FILE = "adopted_from.txt"

# Maximum number of tombstoned file names to push down as a scan filter, which skips non-matching row groups.
_MAX_PUSHDOWN_FILES = 2000


class RawStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    @property
    def exists(self) -> bool:
        return bool(self.versions.committed())

    @property
    def latest_load(self) -> int:
        """The latest committed version number, which increases with every load."""
        return max(
            (version.number for version in self.versions.committed()),
            default=NO_POSITION,
        )

    def snapshot(self, load: int | None = None) -> Clickstream:
        """Return the tables as of ``load`` (default: latest). The ``load`` column identifies each row's source load."""
        active_versions = self._live(load)

        def read_snapshot(table: RawTable) -> DataFrame:
            df = self._written(table, active_versions)
            tombstones_df = broadcast_if_small(self._withdrawn(table, active_versions))
            return df.join(tombstones_df, [SOURCE_FILE, "load"], "left_anti").select(
                *table.columns, "load"
            )

        return Clickstream(read_snapshot)

    def history(self, since: int, until: int) -> Clickstream:
        """Return rows written up to ``until``, with ``before`` and ``after`` flagging visibility at the two loads.

        Rows with neither flag are retained: filtering here would prevent a caller's semi-join from running first.
        """
        versions = self._between(since, until)
        return Clickstream(
            lambda table: self._flagged(
                table, self._written(table, versions), versions, since
            )
        )

    def changes(self, since: int, until: int) -> Clickstream:
        """Return the inserted and deleted rows of ``history``. Only tombstoned files are read from older loads."""
        versions = self._between(since, until)
        old_versions = [version for version in versions if version.number <= since]
        new_versions = versions[len(old_versions) :]

        def read_changes(table: RawTable) -> DataFrame:
            tombstones_df = (
                self._withdrawn(table, new_versions)
                .filter(f"load <= {since}")
                .select(SOURCE_FILE)
            )
            file_names = [
                name for (name,) in tombstones_df.take(_MAX_PUSHDOWN_FILES + 1)
            ]
            file_filter = (
                col(SOURCE_FILE).isin(file_names)
                if len(file_names) <= _MAX_PUSHDOWN_FILES
                else lit(True)
            )
            df = self._written(table, new_versions).unionByName(
                self._written(table, old_versions).filter(file_filter)
            )
            return self._flagged(table, df, versions, since).filter("before != after")

        return Clickstream(read_changes)

    def ledger(self) -> DataFrame:
        """Return the load outcomes of every object processed so far."""
        return LEDGER.read(
            self.spark, *(f"{version.path}/ledger" for version in self._live())
        )

    def latest_entries(self) -> DataFrame:
        """Return the latest ledger entry for each object."""
        return latest_row_per_key(self.ledger(), "object_key", "load")

    def adopt(self, data_dir: str) -> None:
        """Bootstrap an empty store from existing raw tables, which are read in place and never modified."""
        if self.exists:
            raise FileExistsError(f"{self.versions.root} already holds raw tables")
        entries_df = (
            Clickstream.from_folder(self.spark, data_dir)
            .all_rows()
            .groupBy(col(SOURCE_FILE).alias("object_key"))
            .pivot("raw_table", [table.name for table in RAW_TABLES])
            .count()
            .selectExpr(
                "object_key",
                "'adopted' AS status",
                f"{line_counts_sql()} AS line_counts",
            )
        )
        with self.versions.commit(full=True) as version:
            self._write_ledger(version, entries_df)
            source_path = Files(self.spark, data_dir).qualified(data_dir)
            self.versions.files.create(
                f"{version.path}/{_BOOTSTRAP_SOURCE_FILE}", source_path
            )

    def add_load(
        self,
        records_df: DataFrame,
        build_ledger_entries: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Commit one load, reading the source objects only once.

        ``records_df`` is partitioned by ``part``, which is a raw table name or 'notes'. ``build_ledger_entries``
        converts the stored notes into ledger entries. Only rows from objects with status 'loaded' become visible.
        """
        previous_ledger_df = self.ledger()
        with self.versions.commit(full=False) as version:
            records_df.withColumn("load", lit(version.number)).write.partitionBy(
                "part"
            ).parquet(version.path)
            notes_df = self.spark.read.schema(records_df.drop("part").schema).parquet(
                f"{version.path}/part=notes"
            )
            entries_df = self._write_ledger(version, build_ledger_entries(notes_df))
            tombstones_df = _build_tombstones(
                previous_ledger_df, entries_df
            ).withColumn("withdrawn_by", lit(version.number))
            tombstones_df.write.parquet(f"{version.path}/withdrawn")

    def compact(self) -> None:
        """Rewrite the tables without tombstoned rows, so that all earlier versions can be expired."""
        with self.versions.commit(full=True) as version:
            self._write_whole(version, self.snapshot())

    def erase(self, flagged_snapshot: Clickstream, reason: str) -> None:
        """Rewrite the tables without the rows marked ``erased`` in ``flagged_snapshot``."""
        rows_kept = expr("count_if(state = 'after')")
        counts = [
            (expr("count_if(state = 'before')") - rows_kept).alias("rows_erased"),
            rows_kept.alias("rows_kept"),
        ]
        retained = Clickstream(
            lambda table: flagged_snapshot.table(table)
            .filter("NOT erased")
            .drop("erased")
        )
        with self.versions.commit(full=True) as version:
            self._write_whole(version, retained)
            rewritten = Clickstream(lambda table: self._written(table, [version]))
            states_df = union_with_label(
                {"before": self.snapshot().all_rows(), "after": rewritten.all_rows()},
                "state",
            )
            report_df = states_df.groupBy("raw_table", SOURCE_FILE).agg(*counts)
            report_df.write.parquet(f"{version.path}/erasure/{reason}")

    def erasure_report(self, reason: str) -> DataFrame | None:
        """Return per-file row counts if the latest commit is an erasure for ``reason``, otherwise None."""
        paths = [
            f"{version.path}/erasure/{reason}"
            for version in self.versions.committed()[-1:]
        ]
        return (
            ERASURE_REPORT.read(self.spark, *paths)
            if any(map(self.versions.files.exists, paths))
            else None
        )

    def _write_whole(self, version: Version, tables: Clickstream) -> None:
        for table in RAW_TABLES:
            tables.table(table).write.parquet(f"{version.path}/part={table.name}")
        self.ledger().write.parquet(f"{version.path}/ledger")

    def _between(self, since: int, until: int) -> list[Version]:
        """Return the versions needed to reconstruct the tables as of both ``since`` and ``until``."""
        if since == NO_POSITION:
            return self._live(until)
        base_versions = self._live(since)
        exists = self.versions.files.exists
        new_versions = [
            version
            for version in self.versions.committed()
            if since < version.number <= until
        ]
        has_erasure = any(exists(f"{version.path}/erasure") for version in new_versions)
        if (
            has_erasure
            or not base_versions
            or not all(exists(version.path) for version in base_versions)
        ):
            raise FileNotFoundError(f"the raw tables as of load {since} have expired")
        return base_versions + [version for version in new_versions if not version.full]

    def _flagged(
        self, table: RawTable, df: DataFrame, versions: list[Version], since: int
    ) -> DataFrame:
        tombstones_df = broadcast_if_small(self._withdrawn(table, versions))
        return df.join(tombstones_df, [SOURCE_FILE, "load"], "left").selectExpr(
            *table.columns,
            f"load <= {since} AND coalesce(withdrawn_by > {since}, true) AS before",
            "withdrawn_by IS NULL AS after",
        )

    def _live(self, load: int | None = None) -> list[Version]:
        return get_active_versions(
            [v for v in self.versions.committed() if load is None or v.number <= load]
        )

    def _written(self, table: RawTable, versions: list[Version]) -> DataFrame:
        files = self.versions.files
        paths = filter(
            files.exists, (f"{version.path}/part={table.name}" for version in versions)
        )
        df = table.read(self.spark, *paths, load="int")
        if versions and files.exists(
            pointer_path := f"{versions[0].path}/{_BOOTSTRAP_SOURCE_FILE}"
        ):
            bootstrap_df = read_table(self.spark, files.read(pointer_path), table)
            df = bootstrap_df.withColumn("load", lit(BOOTSTRAP_LOAD)).unionByName(df)
        return df

    def _withdrawn(self, table: RawTable, versions: list[Version]) -> DataFrame:
        paths = [
            f"{version.path}/withdrawn" for version in versions if not version.full
        ]
        return (
            TOMBSTONES.read(self.spark, *paths)
            .filter(f"raw_table = '{table.name}'")
            .drop("raw_table")
        )

    def _write_ledger(self, version: Version, entries_df: DataFrame) -> DataFrame:
        entries_df = entries_df.withColumn("load", lit(version.number))
        ledger_path = f"{version.path}/ledger"
        LEDGER.empty(self.spark).unionByName(
            entries_df, allowMissingColumns=True
        ).write.parquet(ledger_path)
        return LEDGER.read(self.spark, ledger_path)


def line_counts_sql() -> str:
    """Return SQL that builds ``line_counts`` from one count column per raw table, omitting nulls (no input)."""
    map_args = ", ".join(f"'{table.name}', {table.name}" for table in RAW_TABLES)
    return f"map_filter(map({map_args}), (raw_table, lines) -> lines IS NOT NULL)"


def _build_tombstones(
    previous_ledger_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Build tombstones for a load's failed files and for the earlier rows that its loaded files supersede."""

    def explode_by_table(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "explode(map_keys(line_counts)) AS raw_table",
            f"object_key AS {SOURCE_FILE}",
            "load",
        )

    superseded_df = (
        explode_by_table(previous_ledger_df.filter("status != 'failed'"))
        .join(
            explode_by_table(entries_df.filter("status = 'loaded'")),
            ["raw_table", SOURCE_FILE],
            "left_semi",
        )
        .groupBy("raw_table", SOURCE_FILE)
        .agg(F.max("load").alias("load"))
    )
    return superseded_df.unionByName(
        explode_by_table(entries_df.filter("status = 'failed'"))
    )
