"""Incremental mart updates that recompute only the rows affected by new loads.

A browser row is affected if it or a location row of its event was inserted or deleted, if its click's device or geo
row changed, or if it lies between its user's old and new last purchase. One scan of the browser table finds all of
these, and one scan of the location table finds their pages. Few other rows are materialized or shuffled.

In user-dependent marts, whether an affected row counts depends on its user's other rows. To find those, each click's
device row and all purchases are materialized as of before and after the loads, and shared by all these marts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count_if, expr, lit, when

from trailmart.clickstream import DEVICE_DEDUP_ORDER, GEO_DEDUP_ORDER, Clickstream
from trailmart.functions.pages import is_product_page, is_purchase
from trailmart.marts import definitions
from trailmart.marts.definitions import (
    JOURNEY_ORDER,
    LEADING_PAGES,
    MARTS,
    REGION_BUYERS,
    SOURCE_USERS,
    Mart,
)
from trailmart.marts.rebuild import shared_by
from trailmart.operators.grouping import nulls_last_key, union_with_label, union_all
from trailmart.operators.joins import (
    broadcast_if_small,
    flag_bloom_matches,
    is_broadcastable,
    join_null_safe,
    bloom_filter_by_keys,
    semi_join,
)
from trailmart.operators.skew import lookup_join, lookup_join_prefiltered
from trailmart.schemas import BROWSER, DEVICE, GEO, LOCATION, RawTable
from trailmart.session import run_concurrently
from trailmart.storage.scratch import materialize, scratch_scope
from trailmart.storage.table import Table
from trailmart.storage.versions import NO_POSITION
from trailmart.storage.warehouse import Warehouse

_SNAPSHOTS = ("before", "after")
_USER_DEPENDENT_MARTS = {LEADING_PAGES, SOURCE_USERS, REGION_BUYERS}
_DEDUP_ORDER_BY_TABLE = {DEVICE: DEVICE_DEDUP_ORDER, GEO: GEO_DEDUP_ORDER}
_REQUIRED_COLUMNS = {
    BROWSER: ("click_id", "event_id", "event_timestamp", "browser_name"),
    LOCATION: ("event_id", "page_url_path", "utm_source", "utm_campaign"),
    **{
        table: ("click_id", *dedup_order)
        for table, dedup_order in _DEDUP_ORDER_BY_TABLE.items()
    },
}


def update_marts_incrementally(
    warehouse: Warehouse, marts: Sequence[Mart] = MARTS
) -> dict[Mart, DataFrame]:
    """Merge pending loads into each mart, and return its changed rows with their ``action``.

    Deleted rows have counts of zero. Each mart records the last load applied to it, so the update is idempotent.
    """
    tables = {mart: warehouse.table(mart) for mart in marts}
    positions = {mart: table.position for mart, table in tables.items()}
    for mart, table in tables.items():
        if mart not in MARTS or (table.exists and positions[mart] == NO_POSITION):
            raise ValueError(
                f"{mart.name} must be rebuilt from the warehouse's raw tables"
            )

    spark = warehouse.spark
    load = warehouse.raw.latest_load
    for since in {position for position in positions.values() if position < load}:
        stale_marts = [mart for mart in marts if positions[mart] == since]
        history = _select_required_columns(warehouse.raw.history(since, load))
        changes = _select_required_columns(warehouse.raw.changes(since, load))
        with scratch_scope():
            current_state = (
                _CurrentState(spark, history)
                if _USER_DEPENDENT_MARTS.intersection(stale_marts)
                else None
            )
            change_set = _ChangeSet(spark, history, changes, current_state, stale_marts)
            run_concurrently(
                spark,
                *(
                    partial(
                        _merge_mart, mart, tables[mart], change_set, current_state, load
                    )
                    for mart in stale_marts
                ),
            )
    return {
        mart: table.changes_at(load)
        .filter(lit(positions[mart] < load))
        .fillna(0, mart.values)
        for mart, table in tables.items()
    }


class _ChangeSet:
    """The affected browser rows and their related rows. ``sides`` holds their snapshots before and after the loads.

    A few rows are Bloom filter false positives. They contribute equally to both snapshots and cancel out.
    """

    def __init__(
        self,
        spark: SparkSession,
        history: Clickstream,
        changes: Clickstream,
        present: _CurrentState | None,
        marts: Sequence[Mart],
    ):
        click_tables = [DEVICE, GEO] if REGION_BUYERS in marts else [DEVICE]
        history = present.history if present else history

        def get_deduplicated_rows(table: RawTable) -> DataFrame:
            if present and table is DEVICE:
                return history.device
            return _deduplicate_per_click(
                bloom_filter_by_keys(
                    history.table(table),
                    _materialize_distinct_keys(changes.table(table), "click_id"),
                ),
                table,
            )

        def find_changed_clicks() -> DataFrame:
            deduplicated = run_concurrently(
                spark,
                *(partial(get_deduplicated_rows, table) for table in click_tables),
            )
            return _materialize_distinct_keys(
                union_all(deduplicated).filter("before != after"), "click_id"
            )

        click_ids, event_ids, shifted_clicks = run_concurrently(
            spark,
            find_changed_clicks,
            lambda: _materialize_distinct_keys(changes.location, "event_id"),
            lambda: present.shifted_clicks() if LEADING_PAGES in marts else None,
        )
        self._ids = {"click_id": click_ids, "event_id": event_ids}

        browser = materialize(
            _find_affected_rows(history, click_ids, event_ids, shifted_clicks)
        )
        tables = [LOCATION, *click_tables]
        related_rows = run_concurrently(
            spark,
            *(
                partial(_materialize_related_rows, history, browser, table)
                for table in tables
            ),
        )
        affected = history.replacing(
            {BROWSER: browser, **dict(zip(tables, related_rows))}
        )
        snapshots = run_concurrently(
            spark,
            *(
                partial(shared_by, spark, _get_snapshot(affected, snapshot), marts)
                for snapshot in _SNAPSHOTS
            ),
        )
        self.sides: dict[str, Clickstream] = dict(zip(_SNAPSHOTS, snapshots))

    def untouched(self, browser: DataFrame) -> DataFrame:
        """Filter materialized browser rows to those that exist in both snapshots with the same related rows."""
        return self._without(
            self._without(browser.filter("before AND after"), "click_id"), "event_id"
        )

    def _without(self, browser: DataFrame, join_key: str) -> DataFrame:
        return browser.join(
            broadcast_if_small(self._ids[join_key]), join_key, "left_anti"
        )


class _CurrentState:
    """The state after the loads. ``raw`` has one device row per click, and ``purchases`` joins only purchase events.

    ``history`` has the deduplicated device row for each snapshot.
    """

    def __init__(self, spark: SparkSession, history: Clickstream):
        def find_purchases() -> dict[RawTable, DataFrame]:
            purchase_pages = history.location.filter(is_purchase()).select(
                "event_id", "page_url_path", *_SNAPSHOTS
            )
            purchase_pages = materialize(purchase_pages.dropna(subset="event_id"))
            browser = bloom_filter_by_keys(
                history.browser.dropna(subset="event_id"),
                purchase_pages.select("event_id"),
            )
            return {BROWSER: materialize(browser), LOCATION: purchase_pages}

        purchases, devices = run_concurrently(
            spark,
            find_purchases,
            lambda: materialize(_deduplicate_per_click(history.device, DEVICE)),
        )
        self.history = history.replacing({DEVICE: devices})
        self._purchase_history = self.history.replacing(purchases)
        self.raw, self.purchases = _get_snapshot(self.history, "after"), _get_snapshot(
            self._purchase_history, "after"
        )

    @cached_property
    def buyers(self) -> DataFrame:
        """Each buyer's last purchase in both snapshots, as ``last_before`` and ``last_after``."""
        purchases = self._purchase_history
        sort_key = nulls_last_key(JOURNEY_ORDER)
        purchase_flags = purchases.location.groupBy("event_id").agg(
            *(bool_or(snapshot).alias(f"paid_{snapshot}") for snapshot in _SNAPSHOTS)
        )
        last_purchase_aggs = (
            F.max(when(expr(f"{snapshot} AND paid_{snapshot}"), sort_key)).alias(
                f"last_{snapshot}"
            )
            for snapshot in _SNAPSHOTS
        )
        return materialize(
            lookup_join(purchases.browser, purchase_flags, purchases.hot_events)
            .groupBy("click_id")
            .agg(*last_purchase_aggs)
            .join(
                bloom_filter_by_keys(
                    purchases.device, purchases.browser.select("click_id")
                ),
                "click_id",
            )
            .groupBy("user_custom_id")
            .agg(
                *(
                    expr(
                        f"max(if({snapshot}, last_{snapshot}, NULL)) AS last_{snapshot}"
                    )
                    for snapshot in _SNAPSHOTS
                )
            )
        )

    def shifted_clicks(self) -> DataFrame:
        """Return the clicks of ``buyers`` whose last purchase changed, with the old and new last purchase."""
        clicks = self._clicks_of(
            materialize(self.buyers.filter("NOT last_before <=> last_after"))
        )
        return materialize(
            clicks.filter("before").select("click_id", "last_before", "last_after")
        )

    def events_of(self, users: DataFrame, hours: DataFrame) -> DataFrame:
        """Return the history's events for the materialized ``users`` in ``hours``, with device type and user."""
        clicks = materialize(self._clicks_of(users).drop(*_SNAPSHOTS))
        browser = bloom_filter_by_keys(self.history.browser, clicks.select("click_id"))
        events = _filter_by_hours(
            self.history.replacing({BROWSER: browser}).events, hours
        )
        return _join_clicks(self.history, events, clicks)

    def partners(self, browser: DataFrame, table: RawTable) -> DataFrame:
        return _materialize_related_rows(self.history, browser, table).filter("after")

    def with_pages(self, browser: DataFrame) -> Clickstream:
        return self.raw.replacing(
            {BROWSER: browser, LOCATION: self.partners(browser, LOCATION)}
        )

    def _clicks_of(self, users: DataFrame) -> DataFrame:
        return lookup_join_prefiltered(
            self.raw.device, users, self.raw.hot_users, nulls_match=True
        )


def _merge_mart(
    mart: Mart,
    table: Table,
    touch: _ChangeSet,
    present: _CurrentState | None,
    load: int,
) -> None:
    if mart is SOURCE_USERS:
        _merge_source_users(table, touch, present, load)
    elif mart is REGION_BUYERS:
        _merge_region_buyers(table, touch, present, load)
    elif mart is LEADING_PAGES:
        table.add_counts(
            _compute_deltas(mart, _count_leading_pages(touch, present)), load
        )
    else:
        table.add_counts(
            _compute_deltas(
                mart,
                {snapshot: mart.build(raw) for snapshot, raw in touch.sides.items()},
            ),
            load,
        )


def _compute_deltas(
    mart: Mart, counts_by_snapshot: Mapping[str, DataFrame]
) -> DataFrame:
    deltas = [
        expr(f"sum(if(side = 'after', {column}, -{column})) AS {column}")
        for column in mart.values
    ]
    return union_with_label(counts_by_snapshot, "side").groupBy(*mart.key).agg(*deltas)


def _merge_region_buyers(
    table: Table, touch: _ChangeSet, present: _CurrentState, load: int
) -> None:
    """Recompute every hour that has an affected purchase, because distinct counts are not additive."""
    purchase_hours = union_all(
        raw.pairs(where=is_purchase()).select("hour") for raw in touch.sides.values()
    )
    affected_hours = materialize(purchase_hours.distinct())
    purchases = materialize(
        _filter_by_hours(present.purchases.events, affected_hours).select(
            *_REQUIRED_COLUMNS[BROWSER]
        )
    )
    tables = {
        BROWSER: purchases,
        DEVICE: _materialize_related_rows(present.raw, purchases, DEVICE),
        GEO: present.partners(purchases, GEO),
    }
    table.replace_groups(
        affected_hours, REGION_BUYERS.build(present.purchases.replacing(tables)), load
    )


def _merge_source_users(
    table: Table, touch: _ChangeSet, present: _CurrentState, load: int
) -> None:
    """Apply the net change in distinct users to each hour and source.

    A row with zero users is kept as long as it has a signed-out visit.
    """
    key = SOURCE_USERS.key
    user_delta = expr(
        "sum(if(user_custom_id IS NULL, 0, int(after) - int(before))) AS gained"
    )
    deltas = materialize(
        _get_visits_for_delta(touch, present)
        .groupBy(*key)
        .agg(user_delta, bool_or("after").alias("seen"))
    )
    existing = materialize(table.read_groups(deltas.select(*key)))
    updated = join_null_safe(deltas, existing, key, "left").withColumn(
        "cnt_users", expr("nvl(cnt_users, 0) + gained")
    )
    table.replace_rows(existing, updated.filter("seen OR cnt_users > 0"), load)


def _get_visits_for_delta(touch: _ChangeSet, present: _CurrentState) -> DataFrame:
    """Return the distinct ``source_visits`` needed for each mart row's delta, flagged ``before`` and ``after``.

    An added or removed visit may duplicate an unaffected one, so its user's events in that hour are also fetched.
    So are the signed-out events of any hour in which a source has no affected visits left.
    """

    def deduplicate_visits(*visits: DataFrame) -> DataFrame:
        flags = ((count_if(snapshot) > 0).alias(snapshot) for snapshot in _SNAPSHOTS)
        return (
            union_all(visits).groupBy(*SOURCE_USERS.key, "user_custom_id").agg(*flags)
        )

    flagged_visits = (
        definitions.source_visits(raw).withColumn(snapshot, lit(True))
        for snapshot, raw in touch.sides.items()
    )
    affected = materialize(deduplicate_visits(*flagged_visits))
    changed_visits = affected.filter(
        "before != after AND user_custom_id IS NOT NULL"
    ).select("hour", "user_custom_id")
    emptied_groups = (
        affected.groupBy(*SOURCE_USERS.key)
        .agg(bool_or("after").alias("seen"))
        .filter("NOT seen")
    )
    lookup_keys = materialize(
        union_all([changed_visits, emptied_groups.select("hour")]).distinct()
    )

    users, hours = (
        lookup_keys.select(column).distinct() for column in ("user_custom_id", "hour")
    )
    user_events = materialize(
        semi_join(present.events_of(materialize(users), hours), lookup_keys).drop(
            "event_time"
        )
    )
    existing_visits = present.with_pages(user_events.filter("before AND after")).pairs(
        "utm_source"
    )
    return deduplicate_visits(
        affected, touch.untouched(existing_visits).select(*affected.columns)
    )


def _count_leading_pages(
    touch: _ChangeSet, present: _CurrentState
) -> Mapping[str, DataFrame]:
    """Compute the leading pages mart over the affected views, for each snapshot."""

    def count_views(snapshot: str, raw: Clickstream) -> DataFrame:
        last_purchases = present.buyers.selectExpr(
            "user_custom_id", f"last_{snapshot} AS last_purchase"
        )
        return definitions.count_leading_views(
            raw, definitions.journey_views(raw, is_product_page()), last_purchases
        )

    return {
        snapshot: count_views(snapshot, raw) for snapshot, raw in touch.sides.items()
    }


def _find_affected_rows(
    history: Clickstream,
    click_ids: DataFrame,
    event_ids: DataFrame,
    shifted_clicks: DataFrame | None,
) -> DataFrame:
    """Find the browser rows that were inserted or deleted, or match the materialized ``click_ids`` or ``event_ids``.

    For ``shifted_clicks``, rows of any age between their user's old and new last purchase are also included.
    This takes a single scan, and may return a few Bloom filter false positives.
    """
    flagged = flag_bloom_matches(
        flag_bloom_matches(history.browser, click_ids, "click_moved"),
        event_ids,
        "page_changed",
    )
    is_affected = expr("before != after OR (after AND (click_moved OR page_changed))")
    if shifted_clicks is not None:
        flagged = flag_bloom_matches(
            flagged, shifted_clicks.select("click_id"), "shifted"
        ).filter(is_affected | expr("after AND shifted"))
        flagged = _join_clicks(history, flagged, shifted_clicks, "left").withColumn(
            "turn", nulls_last_key(JOURNEY_ORDER)
        )
        was_attributed, is_attributed = (
            expr(f"coalesce(turn <= last_{snapshot}, false)") for snapshot in _SNAPSHOTS
        )
        is_affected |= was_attributed != is_attributed
    return flagged.filter(is_affected).select(*history.browser.columns)


def _join_clicks(
    history: Clickstream, browser: DataFrame, clicks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join browser rows from ``history`` to materialized clicks. Hot keys are detected only for a shuffle join."""
    if is_broadcastable(clicks):
        return browser.join(broadcast(clicks), "click_id", how)
    return lookup_join(browser, clicks, history.hot_clicks, how)


def _deduplicate_per_click(df: DataFrame, table: RawTable) -> DataFrame:
    """Keep each click's first row in dedup order for each snapshot, flagged ``before`` and ``after``.

    If that row is the same in both snapshots, it is returned once with both flags set.
    """
    dedup_order = _DEDUP_ORDER_BY_TABLE[table]
    min_before, min_after = (
        F.min(when(col(snapshot), nulls_last_key(dedup_order)))
        for snapshot in _SNAPSHOTS
    )
    unpivot_sql = "stack(2, old, true, old <=> new, if(old <=> new, NULL, new), false, true) AS (least, before, after)"
    return (
        df.filter("click_id IS NOT NULL")
        .groupBy("click_id")
        .agg(min_before.alias("old"), min_after.alias("new"))
        .selectExpr("click_id", unpivot_sql)
        .filter("least IS NOT NULL")
        .select("click_id", *(f"least.{column}" for column in dedup_order), *_SNAPSHOTS)
    )


def _materialize_related_rows(
    raw: Clickstream, browser: DataFrame, table: RawTable
) -> DataFrame:
    """Materialize the rows of ``table`` that join to materialized browser rows, plus Bloom filter false positives."""
    join_keys = browser.select("event_id" if table is LOCATION else "click_id")
    related_rows = bloom_filter_by_keys(
        raw.table(table).dropna(subset=join_keys.columns), join_keys
    )
    return materialize(related_rows if table is LOCATION else related_rows.distinct())


def _filter_by_hours(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Filter events to the given distinct hours, which are bounded by the calendar and so safe to broadcast."""
    return join_null_safe(events, broadcast(hours), ["hour"])


def _materialize_distinct_keys(df: DataFrame, column: str) -> DataFrame:
    return materialize(df.select(column).dropna().distinct())


def _select_required_columns(history: Clickstream) -> Clickstream:
    return Clickstream(
        lambda table: history.table(table).select(
            *_REQUIRED_COLUMNS[table], *_SNAPSHOTS
        )
    )


def _get_snapshot(history: Clickstream, snapshot: str) -> Clickstream:
    return Clickstream(lambda table: history.table(table).filter(snapshot))
