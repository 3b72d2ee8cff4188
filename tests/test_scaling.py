"""Test query plan properties that only matter at scale."""

import re
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from tests.helpers import (
    assert_same_rows,
    largest_partition_share,
    write_tables,
)
from trailmart.analytics import audience, events, journeys, quality
from trailmart.clickstream import Clickstream
from trailmart.dashboard.board import Dashboard
from trailmart.dashboard.filters import Selection
from trailmart.marts.definitions import CAMPAIGN_PURCHASES, EVENTS, LEADING_PAGES, MARTS
from trailmart.marts.rebuild import rebuild_mart
from trailmart.plans import dashboard, estimates, streams
from trailmart.schemas import BUCKET_OBJECTS
from trailmart.sources.tables import read_table
from trailmart.streaming.marts import attribute_views

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def raw(spark, messy_dir):
    return Clickstream.from_folder(spark, messy_dir)


def get_scanned_columns(plan_text):
    """Return the columns that the plan reads from the input tables."""
    schemas = re.findall(r"\.parquet\](?s:.*?)ReadSchema: (.*)", plan_text)
    return set(re.findall(r"(\w+):", " ".join(schemas)))


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_marts_prune_wide_columns_and_avoid_windows_and_python_udfs(
    raw, plan, writes, mart
):
    plan_text = plan(mart.build(raw)) + "".join(writes.values())
    assert "event_id" in get_scanned_columns(plan_text)
    assert not get_scanned_columns(plan_text) & {
        "browser_user_agent",
        "page_url",
        "referer_url",
        "ip_address",
        "input_file_name",
    }
    assert not re.search("Window|Python|Arrow|SinglePartition|Broadcast", plan_text)


def test_purchase_filter_is_pushed_down_to_scan(raw, plan):
    assert "EqualTo(page_url_path,/confirmation)" in plan(CAMPAIGN_PURCHASES.build(raw))


@pytest.mark.parametrize(
    "analysis",
    [
        events.enrich_events,
        quality.join_coverage,
        audience.local_activity,
        journeys.funnel,
        journeys.viewed_together,
    ],
)
def test_unbounded_tables_are_not_broadcast(raw, plan, analysis):
    assert "Broadcast" not in plan(analysis(raw))


@pytest.mark.parametrize(
    "query",
    [
        dashboard.filter_source_campaign,
        estimates.approx_source_overlap,
        streams.stream_campaign_purchases,
    ],
)
def test_range_pair_and_merge_queries_use_equi_joins(spark, messy_dir, plan, query):
    assert not re.search("CartesianProduct|NestedLoop", plan(query(spark, messy_dir)))


def test_dashboard_filters_are_pushed_down_to_mart_scan(raw, plan, warehouse):
    rebuild_mart(warehouse, raw, EVENTS)
    plan_text = plan(
        Dashboard(warehouse).mart(
            EVENTS, Selection(time_from=datetime(2025, 10, 5), browsers=["Fox"])
        )
    )
    assert (
        "GreaterThanOrEqual(hour," in plan_text
        and "EqualTo(browser_name,Fox)" in plan_text
    )


def test_duplicate_events_are_counted_without_join_explosion(spark, tmp_path):
    duplicates = [
        {"event_id": "e", "click_id": "c", "page_url_path": "/confirmation"}
    ] * 200_000
    raw = Clickstream.from_folder(
        spark,
        write_tables(
            tmp_path, browser=duplicates, location=duplicates, device=duplicates
        ),
    )
    assert_same_rows(EVENTS.build(raw), [(None, None, None, 200_000**2, 200_000**2)])


def test_leading_pages_mart_matches_exploded_pre_purchase_pages(raw):
    exploded_df = events.collect_pages_before_purchase(raw).select(
        explode("product_pages").alias("page_url")
    )
    expected = map(tuple, exploded_df.groupBy("page_url").count().collect())
    assert_same_rows(LEADING_PAGES.build(raw).groupBy("page_url").sum("cnt"), expected)


def test_leading_pages_mart_scans_browser_and_location_tables_once(raw, plan, writes):
    plan_text = plan(LEADING_PAGES.build(raw)) + "".join(writes.values())
    assert (
        plan_text.count("raw_browser_events.parquet")
        == plan_text.count("raw_location_events.parquet")
        == 1
    )


def test_skewed_location_rows_are_distributed_across_partitions(spark, tmp_path):
    rows = [{"event_id": str(i), "click_id": str(i)} for i in range(2000)]
    data_dir = write_tables(
        tmp_path, browser=rows, location=rows + rows[:1] * 18_000, device=rows, geo=rows
    )
    enriched_df = events.enrich_events(Clickstream.from_folder(spark, data_dir))
    assert (
        enriched_df.count() == 20_000 and largest_partition_share(enriched_df) <= 0.25
    )


def test_skewed_pending_view_backlog_is_distributed_across_partitions(spark):
    backlog_df = spark.range(20_000).selectExpr(
        "if(id % 10 = 0, string(id), NULL) AS user_custom_id", "id AS turn"
    )
    user_state_df = backlog_df.groupBy("user_custom_id").agg(
        F.max("turn").alias("last_purchase")
    )
    assert largest_partition_share(attribute_views(backlog_df, user_state_df)) <= 0.25
