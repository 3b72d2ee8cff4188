"""Streaming jobs that aggregate browser events into activity metrics over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, count, expr, greatest

from trailmart.clickstream import Clickstream
from trailmart.functions.object_keys import file_date
from trailmart.functions.pages import is_product_page
from trailmart.functions.times import event_time, floor_to_hour
from trailmart.operators.copies import deduplicate_within_batches
from trailmart.operators.grouping import top_n_per_group, union_all
from trailmart.operators.joins import join_null_safe
from trailmart.operators.sessions import (
    SESSION_GAP_MINUTES,
    merge_sessions,
    session_slot,
)
from trailmart.schemas import BROWSER, SOURCE_FILE, TableSpec
from trailmart.session import run_concurrently
from trailmart.storage.scratch import materialize
from trailmart.storage.warehouse import Warehouse
from trailmart.streaming.job import MicroBatchJob

TOP_N_PAGES = 5
TRENDING_WINDOW = "1 hour"
TRENDING_SLIDE = "15 minutes"
ALLOWED_LATENESS_HOURS = 2

CLICK_SESSIONS = TableSpec(
    "click_sessions",
    {
        "day": "date",
        "click_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "events": "bigint",
    },
    key=("day", "click_id", "session_start"),
)
WINDOW_VIEWS = TableSpec(
    "window_views",
    {"window_start": "timestamp_ntz", "page_url": "string", "view_count": "bigint"},
    key=("window_start", "page_url"),
)
TRENDING_PRODUCTS = TableSpec(
    "trending_products",
    {
        "window_start": "timestamp_ntz",
        "rank": "int",
        "page_url": "string",
        "view_count": "bigint",
    },
    key=("window_start", "rank"),
)
OPEN_HOURS = TableSpec(
    "open_hours",
    {"hour": "timestamp_ntz", "on_time_rows": "bigint", "latest": "timestamp_ntz"},
)
CLOSED_HOURS = TableSpec(
    "closed_hours", {"hour": "timestamp_ntz", "on_time_rows": "bigint"}
)
LATE_ROWS = TableSpec("late_rows", {"hour": "timestamp_ntz", **BROWSER.columns})

_END_OF_STREAM = 2**62


class ClickSessionsJob(MicroBatchJob):
    """Sessionizes events by click ID. A late event may extend a stored session or merge two sessions.

    Each session is stored in every day partition from which an event could extend it, so a batch only reads the
    partitions for its own event dates.
    """

    name = "click_sessions"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sessions = self.home.table(CLICK_SESSIONS, by_day="day")

    def prepare(self, browser: DataFrame) -> DataFrame:
        events = browser.select(
            "click_id", "event_id", event_time().alias("event_time")
        ).dropna()
        return (
            deduplicate_within_batches(events, events.columns)
            .drop("copies")
            .dropDuplicates()
            .drop("event_id")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        partial_sessions = batch.groupBy("click_id", session_slot()).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("events"),
        )
        stored_rows = materialize(
            self.sessions.read_groups(
                batch.selectExpr("date(event_time) AS day", "click_id")
            )
        )
        existing = stored_rows.drop("day").distinct()
        merged = merge_sessions(
            union_all([existing, partial_sessions]),
            "click_id",
            F.sum("events").alias("events"),
        )
        gap = f"interval {SESSION_GAP_MINUTES} minutes"
        day_expr = f"explode(sequence(date(session_start - {gap}), date(session_end + {gap}))) AS day"
        self.sessions.replace_rows(
            existing.selectExpr("*", day_expr),
            merged.selectExpr("*", day_expr),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().filter("day = date(session_start)").drop("day")


class TrendingProductsJob(MicroBatchJob):
    """Tracks the most viewed product pages per sliding window. The location table of ``raw`` is treated as static.

    Counts only increase, so a window's new top N can be computed from its previous top N and the pages in the batch.
    """

    name = "trending_products"

    def __init__(self, warehouse: Warehouse, raw: Clickstream):
        super().__init__(warehouse)
        self.raw = raw

    def prepare(self, browser: DataFrame) -> DataFrame:
        return browser.select("event_id", "event_timestamp")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        views_table = self.home.table(WINDOW_VIEWS)
        trending_table = self.home.table(TRENDING_PRODUCTS)
        views_table.add_counts(
            self.raw.around(batch)
            .pairs("page_url_path", where=is_product_page())
            .groupBy(
                F.window("event_time", TRENDING_WINDOW, TRENDING_SLIDE), "page_url_path"
            )
            .agg(F.sum("copies").alias("view_count"))
            .selectExpr(
                "window.start AS window_start",
                "page_url_path AS page_url",
                "view_count",
            ),
            batch_id,
        )
        updated_counts = views_table.changes_at(batch_id)
        affected_windows = updated_counts.select("window_start").distinct()
        candidates = (
            union_all([trending_table.read_groups(affected_windows), updated_counts])
            .groupBy(*WINDOW_VIEWS.key)
            .agg(F.max("view_count").alias("view_count"))
        )
        top_pages = top_n_per_group(
            candidates, ["window_start"], "view_count", ["page_url"], TOP_N_PAGES
        )
        trending_table.replace_groups(affected_windows, top_pages, batch_id)

    def result(self) -> DataFrame:
        return self.home.table(TRENDING_PRODUCTS).read()


class HourlyCountFinalizer(MicroBatchJob):
    """Publishes each hour's final row count once, and routes rows that arrive later to a separate table.

    The ``clock`` column is the maximum event time seen so far and advances after each file date. An hour closes
    when ``clock`` is ``ALLOWED_LATENESS_HOURS`` past its end. Micro-batches must contain complete file dates, oldest
    first. A batch with several dates, e.g. during catch-up, gives the same result as processing them one at a time.
    """

    name = "hour_closer"

    def prepare(self, browser: DataFrame) -> DataFrame:
        events = browser.withColumns(
            {"file_date": file_date(SOURCE_FILE), "event_time": event_time()}
        )
        return events.withColumn("hour", floor_to_hour())

    def update(self, batch: DataFrame, batch_id: int) -> None:
        open_table = self.home.table(OPEN_HOURS)
        closed_table = self.home.table(CLOSED_HOURS)
        if closed_table.position == _END_OF_STREAM:
            raise RuntimeError(
                "all hours have been closed, so this stream can take no more rows"
            )
        is_closed = f"coalesce(hour + interval {1 + ALLOWED_LATENESS_HOURS} hours <= clock, false)"
        # The hour containing the maximum event time is always open, so ``clock`` can be restored from this table.
        previous_state = open_table.read(before=batch_id)
        events = join_null_safe(
            batch,
            broadcast(_get_max_event_time_before_each_date(batch, previous_state)),
            ["file_date"],
        )
        hourly_counts = (
            events.filter(f"NOT {is_closed}")
            .selectExpr("hour", "1L AS on_time_rows", "event_time AS latest")
            .unionByName(previous_state)
            .groupBy("hour")
            .agg(
                F.sum("on_time_rows").alias("on_time_rows"),
                F.max("latest").alias("latest"),
            )
            .transform(materialize)
        )
        hourly_counts = hourly_counts.withColumn(
            "clock", hourly_counts.agg(F.max("latest")).scalar()
        )
        run_concurrently(
            self.spark,
            lambda: self.home.table(LATE_ROWS).append(
                events.filter(is_closed), batch_id
            ),
            lambda: closed_table.append(hourly_counts.filter(is_closed), batch_id),
            lambda: open_table.overwrite(
                hourly_counts.filter(f"NOT {is_closed}"), batch_id
            ),
        )

    def finish(self) -> None:
        """Close all open hours, including the null hour. Call only once the stream has permanently ended."""
        self.home.table(CLOSED_HOURS).append(
            self.home.table(OPEN_HOURS).read(), _END_OF_STREAM
        )

    def result(self) -> DataFrame:
        """Return the published and late row counts for each hour."""
        late_rows = self.home.table(LATE_ROWS).read().selectExpr("hour", "true AS late")
        return (
            union_all([self.home.table(CLOSED_HOURS).read(), late_rows])
            .groupBy("hour")
            .agg(
                expr("coalesce(sum(on_time_rows), 0) AS on_time_rows"),
                count("late").alias("late_rows"),
            )
        )


def _get_max_event_time_before_each_date(
    batch: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return the maximum event time seen before each file date in the batch.

    There is only one row per date, so the unpartitioned window and the result stay small.
    """
    window = Window.orderBy(asc_nulls_last("file_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_time = greatest(
        F.max("latest").over(window), previous_state.agg(F.max("latest")).scalar()
    )
    return (
        batch.groupBy("file_date")
        .agg(F.max("event_time").alias("latest"))
        .select("file_date", max_event_time.alias("clock"))
    )
