"""A versioned table with atomic, idempotent overwrite, append and merge operations."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from trailmart.operators.joins import join_null_safe, bloom_filter
from trailmart.schemas import TableSpec
from trailmart.storage.scratch import materialize
from trailmart.storage.versions import (
    NO_POSITION,
    Version,
    Versions,
    get_active_versions,
)

# After this many change versions, the next write compacts them into one to keep reads cheap.
MAX_CHANGE_VERSIONS = 64

_DAY_FOLDER = "day_number"


class Table:
    """A versioned Parquet table stored under ``path``.

    Incremental writes take the ``position`` of their input (a micro-batch ID or a load number) and are
    no-ops if the table has already reached it. Together with ``read(before=position)``, this makes a step
    that writes several tables safe to retry after an interruption between any two writes.

    If ``by_day`` names a time column in the key, the table is partitioned by day and writes read only affected days.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, by_day: str | None = None
    ):
        self.spark = spark
        self.spec = spec
        self.by_day = by_day
        self.versions = Versions(spark, path)

    @property
    def exists(self) -> bool:
        return bool(self.versions.committed())

    @property
    def position(self) -> int:
        committed = self.versions.committed()
        return committed[-1].position if committed else NO_POSITION

    def days_of(self, df: DataFrame) -> set[str] | None:
        """Return the day partitions of ``df`` for pruning in ``read``. Only one row per calendar day is collected."""
        if not self.by_day:
            return None
        return {
            f"{_DAY_FOLDER}={day}"
            for (day,) in df.select(self._day()).distinct().collect()
        }

    def read(
        self, before: int | None = None, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current table or its state prior to position ``before``, optionally pruned to ``days``."""
        committed = self.versions.committed()
        active_versions = get_active_versions(
            [v for v in committed if before is None or v.position < before]
        )
        change_versions = [v for v in active_versions if self.spec.key and not v.full]
        df = self.spec.read(
            self.spark,
            *self._folders(
                [v for v in active_versions if v not in change_versions], days
            ),
        )
        return (
            self._apply(df, self._latest_changes(change_versions, days))
            if change_versions
            else df
        )

    def changes_at(self, position: int) -> DataFrame:
        """Return the rows written by the merge at ``position``, each with its ``action``."""
        committed = self.versions.committed()
        return self._latest_changes(
            [
                v
                for v in committed
                if v.position == position and _is_single_write_delta(v)
            ]
        )

    def overwrite(self, df: DataFrame, position: int = NO_POSITION) -> None:
        """Overwrite the table. Files are sorted by key to enable data skipping for key filters."""
        df = self._conform(df)
        with self.versions.commit(full=True, position=position) as version:
            self._write(
                df.sortWithinPartitions(*self.spec.key) if self.spec.key else df,
                version,
            )

    def append(self, df: DataFrame, position: int) -> None:
        """Append rows to a table that has no key."""
        self._write_changes(self._conform(df), position)

    def merge(self, changes: DataFrame, position: int) -> None:
        """Apply at most one change per key: ``action`` 'delete' deletes the row, and any other action upserts it."""
        self._write_changes(self._conform(changes, "action"), position)

    def upsert(self, df: DataFrame, position: int) -> None:
        """Insert rows, replacing any existing row with the same key."""
        self.merge(df.withColumn("action", lit("upsert")), position)

    def add_counts(self, deltas_df: DataFrame, position: int) -> None:
        """Add signed deltas, one row per key, to a table of counts.

        A row is deleted when its first count column drops to zero.
        """
        count_cols = self.spec.values
        existing_df = self.spec.empty(self.spark)
        if self.exists:
            deltas_df = materialize(deltas_df)
            existing_df = bloom_filter(
                self.read(days=self.days_of(deltas_df)), deltas_df, *self.spec.key
            )
        existing_df = existing_df.withColumnsRenamed(
            {column: f"stored_{column}" for column in count_cols}
        )
        action_sql = f"""CASE WHEN stored_{count_cols[0]} IS NULL THEN 'insert'
                          WHEN {count_cols[0]} < 0 AND stored_{count_cols[0]} + {count_cols[0]} = 0 THEN 'delete'
                          WHEN {" OR ".join(f"{column} != 0" for column in count_cols)} THEN 'update' END"""
        changes = join_null_safe(
            deltas_df, existing_df, self.spec.key, "left"
        ).selectExpr(
            *self.spec.key,
            *(
                f"{column} + coalesce(stored_{column}, 0) AS {column}"
                for column in count_cols
            ),
            f"{action_sql} AS action",
        )
        self.merge(changes.filter("action IS NOT NULL"), position)

    def replace_groups(
        self, groups_df: DataFrame, replacement_df: DataFrame, position: int
    ) -> None:
        """Replace all rows in the given groups with ``replacement_df``, merging only the differences.

        The columns of ``groups_df`` must be part of the key, and every replacement row must belong to those groups.
        """
        self.replace_rows(self.read_groups(groups_df), replacement_df, position)

    def replace_rows(
        self, existing_df: DataFrame, replacement_df: DataFrame, position: int
    ) -> None:
        """Replace the rows in ``existing_df`` with ``replacement_df``, merging only the differences."""
        values_sql = f"struct({', '.join(self.spec.values)})"
        old_df = existing_df.selectExpr(*self.spec.key, f"{values_sql} AS old")
        new_df = self._conform(replacement_df).selectExpr(
            *self.spec.key, f"{values_sql} AS new"
        )
        diff_df = join_null_safe(old_df, new_df, self.spec.key, "full").filter(
            "NOT old <=> new"
        )
        action_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        self.merge(
            diff_df.selectExpr(*self.spec.key, "new.*", f"{action_sql} AS action"),
            position,
        )

    def read_groups(self, groups_df: DataFrame) -> DataFrame:
        """Semi-join the table to ``groups_df`` on all group columns, using a Bloom filter to reduce the shuffle."""
        candidates_df = bloom_filter(
            self.read(days=self.days_of(groups_df)), groups_df, *groups_df.columns
        )
        return join_null_safe(candidates_df, groups_df, groups_df.columns, "left_semi")

    def _conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        casts = [
            f"cast(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in self.spec.columns.items()
        ]
        return df.selectExpr(*casts, *extra_columns)

    def _write_changes(self, df: DataFrame, position: int) -> None:
        if self.position >= position:
            return
        with self.versions.commit(full=False, position=position) as version:
            self._write(df.withColumn("version", lit(version.number)), version)
        self._fold(position)

    def _fold(self, position: int) -> None:
        """Compact recent deltas into one version once they exceed ``MAX_CHANGE_VERSIONS``.

        Older versions are rewritten only to apply changes to a keyed table. That happens each time the version
        number doubles, so the total bytes written stay proportional to the input.
        """
        active_versions = get_active_versions(self.versions.committed())
        deltas = [
            version for version in active_versions if _is_single_write_delta(version)
        ]
        if len(deltas) <= MAX_CHANGE_VERSIONS:
            return
        if self.spec.key and (
            not active_versions[0].full
            or active_versions[-1].number >= 2 * active_versions[0].number
        ):
            self.overwrite(self.read(), position)
            return
        df = (
            self._latest_changes(deltas)
            if self.spec.key
            else self.spec.read(self.spark, *self._folders(deltas))
        )
        with self.versions.commit(
            full=False, position=position, replaces_from=deltas[0].number
        ) as version:
            self._write(df.withColumn("version", lit(version.number)), version)

    def _write(self, df: DataFrame, version: Version) -> None:
        writer = (
            df.withColumn(_DAY_FOLDER, self._day()).write.partitionBy(_DAY_FOLDER)
            if self.by_day
            else df.write
        )
        writer.parquet(version.path)

    def _day(self) -> Column:
        return expr(f"coalesce(string(unix_date(date({self.by_day}))), 'none')")

    def _folders(
        self, versions: list[Version], days: Collection[str] | None = None
    ) -> list[str]:
        if not self.by_day:
            return [version.path for version in versions]
        partitions = (
            (version.path, day)
            for version in versions
            for day in self.versions.files.names(version.path)
        )
        return [
            f"{path}/{day}" for path, day in partitions if days is None or day in days
        ]

    def _latest_changes(
        self, versions: list[Version], days: Collection[str] | None = None
    ) -> DataFrame:
        changes = self.spec.read(
            self.spark, *self._folders(versions, days), action="string", version="int"
        )
        if len(versions) > 1:
            dedupe_window = Window.partitionBy(*self.spec.key).orderBy(desc("version"))
            changes = changes.withColumn(
                "age", row_number().over(dedupe_window)
            ).filter("age = 1")
        return changes.select(*self.spec.columns, "action")

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(base_df, changes, self.spec.key, "left_anti")
        return unchanged_df.unionByName(
            changes.filter("action != 'delete'").drop("action")
        )


def _is_single_write_delta(version: Version) -> bool:
    """Return whether a version holds the uncompacted changes of a single write."""
    return not version.full and version.replaces_from == version.number
