"""Data erasure for users who have been inactive since a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, lit

from trailmart.clickstream import Clickstream
from trailmart.functions.object_keys import file_date
from trailmart.marts.rebuild import refresh_marts
from trailmart.operators.joins import anti_join
from trailmart.operators.skew import HotKeys, lookup_join_prefiltered
from trailmart.schemas import DEVICE, LOCATION, SOURCE_FILE, RawTable
from trailmart.storage.scratch import materialize, scratch_scope
from trailmart.storage.warehouse import Warehouse


def erase_inactive(warehouse: Warehouse, cutoff_date: date) -> DataFrame:
    """Delete the raw rows flagged by ``mark_inactive``, refresh the marts, and return the counts per file.

    All four tables change in one commit, tagged with the cutoff date. A rerun after that commit only
    refreshes the marts, so users who appear inactive only because of this erasure are not erased too.

    This job never writes erased rows. Data written by earlier loads is superseded, but remains until a retention
    job deletes the warehouse's ``superseded_paths``. Adopted (external) tables must be deleted by their owner.
    """
    reason = f"inactive_before_{cutoff_date}"
    if warehouse.raw.erasure_report(reason) is None:
        with scratch_scope():
            warehouse.raw.erase(
                mark_inactive(warehouse.raw.snapshot(), cutoff_date), reason
            )
    refresh_marts(warehouse)
    return warehouse.raw.erasure_report(reason)


def mark_inactive(raw: Clickstream, cutoff_date: date) -> Clickstream:
    """Set the ``erased`` flag for users whose device rows all come from files dated before ``cutoff_date``.

    This covers their device rows, all rows with the same click IDs, and the location rows of those clicks' events.
    """

    def materialize_distinct_keys(df: DataFrame, column: str) -> DataFrame:
        return materialize(df.select(column).dropna().distinct())

    user_files = raw.device.select("user_custom_id", SOURCE_FILE).distinct()
    is_before_cutoff = coalesce(file_date(SOURCE_FILE) < cutoff_date, lit(False))
    inactive_users = (
        user_files.groupBy("user_custom_id")
        .agg(bool_and(is_before_cutoff).alias("inactive"))
        .filter("inactive")
    )
    user_ids = materialize_distinct_keys(inactive_users, "user_custom_id")
    click_ids = materialize_distinct_keys(
        lookup_join_prefiltered(
            raw.device.select("user_custom_id", "click_id"), user_ids, raw.hot_users
        ),
        "click_id",
    )
    event_ids = materialize_distinct_keys(
        lookup_join_prefiltered(
            raw.browser.select("click_id", "event_id"), click_ids, raw.hot_clicks
        ),
        "event_id",
    )

    def read_flagged_table(table: RawTable) -> DataFrame:
        df = raw.table(table)
        if table is LOCATION:
            return _with_erased_flag(df, event_ids, raw.hot_events)
        if table is not DEVICE:
            return _with_erased_flag(df, click_ids, raw.hot_clicks)
        # An inactive user's device rows are already matched by click ID, unless that ID is null.
        flagged_by_click = _with_erased_flag(
            df.filter("click_id IS NOT NULL"), click_ids, raw.hot_clicks
        )
        return flagged_by_click.unionByName(
            _with_erased_flag(df.filter("click_id IS NULL"), user_ids, raw.hot_users)
        )

    return Clickstream(read_flagged_table)


def _with_erased_flag(
    df: DataFrame, keys_to_erase: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Flag retained and erased rows in separate joins, so reading only retained rows shuffles very few full rows."""
    retained_df = anti_join(df, keys_to_erase).withColumn("erased", lit(False))
    return retained_df.unionByName(
        lookup_join_prefiltered(df, keys_to_erase, hot_keys).withColumn(
            "erased", lit(True)
        )
    )
