"""Test the models' deterministic columns against SQL and their predictions against held-out data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.helpers import TABLES, assert_matches_sql, read_rows, run_sql, write_tables
from trailmart.models.segments import ACTIVITY_COLUMNS
from trailmart.models.automation import HUMAN_EVENTS
from trailmart.plans import marts, marts_sql, models
from trailmart.plans.common_sql import with_shared_ctes

SPLIT_TIMESTAMP = "TIMESTAMP '2025-10-24'"


@pytest.fixture(scope="module")
def other_future_dir(sample_dir, tmp_path_factory):
    """Copy the sample data, keeping only each click's first page view from the split timestamp onward."""
    later_views_sql = with_shared_ctes(
        f"""
        SELECT event_id FROM page_views GROUP BY event_id HAVING min(step) > 1 AND min(event_time) >= {SPLIT_TIMESTAMP}"""
    )
    dropped_ids = {
        event_id for (event_id,) in run_sql(sample_dir, later_views_sql).fetchall()
    }
    tables = {
        name: read_rows(sample_dir, TABLES[name])
        for name in ("browser", "location", "device")
    }
    tables["browser"] = [
        row for row in tables["browser"] if row["event_id"] not in dropped_ids
    ]
    return write_tables(tmp_path_factory.mktemp("other_future"), **tables)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (models.purchase_propensity, "bought"),
        (models.product_recommendations, ""),
        (models.hourly_traffic_forecast, "actual"),
    ],
)
def test_predictions_have_no_future_data_leakage(
    spark, sample_dir, other_future_dir, query, outcome
):
    def collect_predictions(data_dir):
        rows = query(spark, data_dir).drop(outcome).collect()
        return {
            tuple(
                f"{value:.6f}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    assert collect_predictions(sample_dir) == collect_predictions(other_future_dir)


def test_propensity_scores_every_held_out_click(spark, data_dir):
    result_df = models.purchase_propensity(spark, data_dir)
    held_out_clicks_sql = with_shared_ctes(f"""
        SELECT click_id, bool_or(is_purchase) AS bought FROM page_views
        GROUP BY click_id HAVING min(event_time) >= {SPLIT_TIMESTAMP}""")
    assert_matches_sql(
        result_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        data_dir,
        held_out_clicks_sql,
    )


def test_propensity_meets_auc_and_calibration_thresholds_on_held_out_clicks(
    spark, large_dir
):
    scored = models.purchase_propensity(spark, large_dir).toPandas()
    num_positives = scored.bought.sum()
    num_negatives = (~scored.bought).sum()
    area_under_roc = (
        scored.probability.rank()[scored.bought].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert area_under_roc >= 0.65
    assert abs(scored.probability.mean() - scored.bought.mean()) <= 0.03


def test_segment_activity_counts_match_sql(spark, data_dir):
    result_df = models.visitor_segments(spark, data_dir)
    activity_sql = with_shared_ctes(
        """
        SELECT user_custom_id, count(DISTINCT click_id) AS click_count, count(*) AS view_count,
               count(*) FILTER (is_product_page) AS product_views, count(*) FILTER (is_purchase) AS purchases
        FROM page_views JOIN click_devices USING (click_id) WHERE user_custom_id IS NOT NULL GROUP BY ALL"""
    )
    assert_matches_sql(
        result_df.where("segment BETWEEN 0 AND 4").drop("segment"),
        data_dir,
        activity_sql,
    )


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    users = models.visitor_segments(spark, large_dir).toPandas()
    log_counts = np.log1p(users[list(ACTIVITY_COLUMNS)].to_numpy())
    features = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    segments = users.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[range(len(features)), segments].sum()
        <= 0.35 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9


def product_views(data_dir):
    """Return the products each user viewed in the training period and in the held-out period."""
    views_sql = with_shared_ctes(
        f"""
        SELECT DISTINCT event_time >= {SPLIT_TIMESTAMP}, user_custom_id, page_url_path
        FROM page_views JOIN click_devices USING (click_id) WHERE is_product_page AND user_custom_id IS NOT NULL"""
    )
    views_by_period = (defaultdict(set), defaultdict(set))
    for is_held_out, user, product in run_sql(data_dir, views_sql).fetchall():
        views_by_period[is_held_out][user].add(product)
    return views_by_period


def get_ranked_recommendations(spark, data_dir):
    recommendations = defaultdict(dict)
    for user, rank, product in models.product_recommendations(
        spark, data_dir
    ).collect():
        assert recommendations[user].setdefault(product, rank) == rank
    return recommendations


def test_recommends_up_to_five_unseen_products_per_user(spark, data_dir):
    train_views, _ = product_views(data_dir)
    catalogue = set().union(*train_views.values())
    recommendations = get_ranked_recommendations(spark, data_dir)
    assert recommendations.keys() <= train_views.keys()
    for user, products in train_views.items():
        assert recommendations[user].keys() <= catalogue - products
        assert (
            sorted(recommendations[user].values())
            == [1, 2, 3, 4, 5][: len(catalogue - products)]
        )


def test_recommendations_beat_popularity_baseline_on_held_out_views(spark, large_dir):
    train_views, test_views = product_views(large_dir)
    popular = [
        product
        for product, _ in Counter(
            p for products in train_views.values() for p in products
        ).most_common()
    ]
    recommendations = get_ranked_recommendations(spark, large_dir)
    hits = sum(
        not test_views[user].isdisjoint(recommendations[user]) for user in train_views
    )
    baseline_hits = sum(
        not test_views[user].isdisjoint(
            [p for p in popular if p not in train_views[user]][:5]
        )
        for user in train_views
    )
    assert hits >= 1.3 * baseline_hits > 0


def test_forecast_covers_every_hour_of_every_known_device_type(spark, data_dir):
    result_df = models.hourly_traffic_forecast(spark, data_dir)
    actuals_sql = with_shared_ctes(f"""
        WITH typed AS (SELECT device_type, hour FROM timed_rows LEFT JOIN click_devices USING (click_id))
        SELECT known.device_type, week.hour, count(typed.hour) AS actual
        FROM (SELECT DISTINCT device_type FROM typed WHERE hour >= '2025-10-03' AND hour < {SPLIT_TIMESTAMP}) known
        CROSS JOIN range({SPLIT_TIMESTAMP}, TIMESTAMP '2025-10-31', INTERVAL 1 HOUR) week(hour)
        LEFT JOIN typed ON typed.device_type IS NOT DISTINCT FROM known.device_type AND typed.hour = week.hour
        GROUP BY ALL""")
    assert_matches_sql(
        result_df.where("forecast BETWEEN 0 AND 1e18").drop("forecast"),
        data_dir,
        actuals_sql,
    )


def test_forecast_beats_training_mean_on_held_out_week(spark, large_dir):
    train_mean_sql = with_shared_ctes(
        f"SELECT count(*) / 504 FROM timed_rows WHERE hour >= '2025-10-03' AND hour < {SPLIT_TIMESTAMP}"
    )
    [(train_mean,)] = run_sql(large_dir, train_mean_sql).fetchall()
    totals = (
        models.hourly_traffic_forecast(spark, large_dir)
        .toPandas()
        .groupby("hour")[["actual", "forecast"]]
        .sum()
    )
    assert (totals.actual - totals.forecast).abs().mean() <= 0.8 * (
        totals.actual - train_mean
    ).abs().mean()


def test_bots_are_flagged_and_excluded_from_human_events_mart(
    spark, warehouse, tmp_path
):
    def make_events(
        click_id,
        num_events,
        interval_seconds,
        num_pages,
        user_agent="Browser/5.0 (Cubot phone)",
    ):
        for i in range(num_events):
            event_time = datetime(2025, 10, 1) + timedelta(seconds=i * interval_seconds)
            yield {
                "click_id": click_id,
                "event_id": f"{click_id}-{i}",
                "event_timestamp": event_time.isoformat(),
                "browser_user_agent": user_agent,
                "page_url_path": f"/product_{i % num_pages}",
            }

    # The visits and user agents are synthetic.
    human_rows = [
        *make_events("shopper", 12, 40, 8),
        *make_events("keen", 50, 25, 40),
        *make_events("no agent", 3, 30, 3, None),
    ]
    human_rows += [*make_events("retried", 2, 30, 2)] * 100 + [
        {"click_id": "no clock", "event_timestamp": "undefined"}
    ]
    bot_rows = [
        *make_events("monitor", 200, 600, 1),
        *make_events("scraper", 300, 0.2, 5),
        *make_events("slow crawler", 300, 10, 300),
        *make_events("polite", 2, 60, 2, "Indexbot/1.0 (+https://index.example)"),
    ]
    all_traffic_dir = write_tables(
        tmp_path / "all",
        **dict.fromkeys(["browser", "location", "device"], human_rows + bot_rows),
    )
    flags = {
        row.click_id: row.is_automated
        for row in models.detect_automated_clicks(spark, all_traffic_dir).collect()
    }
    assert flags == {row["click_id"]: False for row in human_rows} | {
        row["click_id"]: True for row in bot_rows
    }

    human_traffic_dir = write_tables(
        tmp_path / "people",
        **dict.fromkeys(["browser", "location", "device"], human_rows),
    )
    for mart_df in (
        marts.human_events_mart(spark, all_traffic_dir, warehouse.root),
        warehouse.table(HUMAN_EVENTS).read(),
    ):
        assert_matches_sql(
            mart_df, human_traffic_dir, marts_sql.BROWSER_DEVICE_HOURLY_EVENTS_AGG
        )


def test_only_site_monitor_is_flagged_in_sample_data(spark, sample_dir):
    top_click_sql = "SELECT click_id FROM raw_browser_events GROUP BY ALL ORDER BY count(*) DESC LIMIT 1"
    flagged_df = (
        models.detect_automated_clicks(spark, sample_dir)
        .where("is_automated")
        .select("click_id")
    )
    assert_matches_sql(flagged_df, sample_dir, top_click_sql)


def test_outlet_bot_classifier_meets_recall_and_precision_on_held_out_clicks(
    spark, large_dir
):
    labels_df = spark.read.parquet(f"{large_dir}/click_labels.parquet").selectExpr(
        "click_id", "is_automated AS truth"
    )
    predictions_df = (
        models.classify_outlet_clicks(spark, large_dir)
        .where("held_out")
        .join(labels_df.dropna(), "click_id")
    )
    count_exprs = (
        f"count_if({condition})"
        for condition in ("is_automated AND truth", "is_automated", "truth")
    )
    true_positives, predicted_positives, actual_positives = predictions_df.selectExpr(
        *count_exprs
    ).first()
    assert (
        true_positives >= 0.6 * actual_positives
        and true_positives >= 0.8 * predicted_positives
    )
