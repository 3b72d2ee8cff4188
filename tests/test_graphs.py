"""Test the iterative graph queries against dense linear algebra and breadth-first search."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from tests.helpers import assert_same_rows, run_sql, write_tables
from trailmart.operators import flow
from trailmart.plans import audience, journeys
from trailmart.plans.common_sql import with_shared_ctes


def compute_absorption_probabilities(transitions, target):
    """Return each state's probability of reaching the target, given (state, next state) counts. None marks an exit."""
    states = sorted(
        {state for transition in transitions for state in transition} - {None}
        | {target},
        key=repr,
    )
    outgoing_counts = Counter(state for state, _ in transitions.elements())
    matrix = np.eye(len(states))
    for (state, next_state), count in transitions.items():
        if next_state is not None:
            matrix[states.index(state), states.index(next_state)] -= (
                count / outgoing_counts[state]
            )
    return dict(
        zip(
            states,
            np.linalg.solve(matrix, [state == target for state in states]).tolist(),
        )
    )


def test_stitched_identities_match_connected_components(spark, data_dir):
    neighbours = defaultdict(set)
    edges = run_sql(
        data_dir,
        "SELECT 'user:' || user_custom_id, 'device:' || user_domain_id FROM raw_device_events",
    )
    for edge in edges.fetchall():
        for node in filter(None, edge):
            neighbours[node].update(filter(None, edge))
    expected = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        expected += [(member, min(component), len(component)) for member in component]
    assert_same_rows(audience.stitch_user_identities(spark, data_dir), expected)


def test_page_importance_matches_exact_pagerank(spark, data_dir):
    base_url_expr = "regexp_extract(COLUMNS(['referer_url', 'page_url']), '^[^?#]*')"
    rows = run_sql(
        data_dir,
        f"SELECT {base_url_expr} FROM (SELECT referer_url, page_url FROM raw_location_events)",
    ).fetchall()
    links = [link for link in rows if None not in link]
    urls = sorted({url for link in links for url in link})
    weights = np.zeros((len(urls), len(urls)))
    for (source, target), count in Counter(links).items():
        weights[urls.index(target), urls.index(source)] = count
    adjusted_weights = np.where(weights.any(axis=0), weights, 1)
    teleport = np.full(len(urls), 0.15) / len(urls)
    scores = np.linalg.solve(
        np.eye(len(urls)) - 0.85 * adjusted_weights / adjusted_weights.sum(axis=0),
        teleport,
    )
    expected = zip(urls, scores.tolist(), weights.sum(axis=1).astype(int).tolist())
    assert_same_rows(journeys.page_importance(spark, data_dir), expected)


def test_purchase_probability_matches_markov_chain_absorption(spark, data_dir):
    paths = run_sql(
        data_dir,
        with_shared_ctes(
            "SELECT list(page_url_path ORDER BY step) FROM page_views GROUP BY click_id"
        ),
    )
    transitions = Counter()
    for (path,) in paths.fetchall():
        truncated_path = (
            path[: path.index("/confirmation") + 1] if "/confirmation" in path else path
        )
        transitions.update(pairwise([*truncated_path, None]))
    probabilities = compute_absorption_probabilities(transitions, "/confirmation")
    view_counts = Counter(page for page, _ in transitions.elements())
    expected = [
        (page, count, probabilities[page]) for page, count in view_counts.items()
    ]
    assert_same_rows(journeys.page_purchase_probability(spark, data_dir), expected)


def expected_removal_effects(data_dir):
    start, conversion = 0, 1
    user_clicks_sql = with_shared_ctes("""
        SELECT list((source, bought) ORDER BY began, click_id)
        FROM (SELECT user_custom_id, click_id, coalesce(min(utm_source), '(direct)') AS source,
                     min(event_time) AS began, bool_or(is_purchase) AS bought
              FROM device_pairs WHERE event_time IS NOT NULL AND user_custom_id IS NOT NULL GROUP BY ALL)
        GROUP BY user_custom_id""")
    transitions = Counter()
    for (clicks,) in run_sql(data_dir, user_clicks_sql).fetchall():
        sources, purchased = zip(*clicks)
        journey = (
            [*sources[: purchased.index(True) + 1], conversion]
            if any(purchased)
            else [*sources, None]
        )
        transitions.update(pairwise([start, *journey]))

    def compute_conversion_rate(removed_source=None):
        remaining_transitions = Counter(
            {
                edge: count
                for edge, count in transitions.items()
                if edge[0] != removed_source
            }
        )
        return compute_absorption_probabilities(remaining_transitions, conversion)[
            start
        ]

    sources = {state for state, _ in transitions} - {start}
    if not any(next_state == conversion for _, next_state in transitions):
        return [(source, None, None) for source in sources]
    effects = {
        source: 1 - compute_conversion_rate(source) / compute_conversion_rate()
        for source in sources
    }
    return [
        (source, effect, effect / sum(effects.values()))
        for source, effect in effects.items()
    ]


def test_removal_effect_matches_markov_chain_without_each_source(spark, data_dir):
    assert_same_rows(
        journeys.source_removal_effect(spark, data_dir),
        expected_removal_effects(data_dir),
    )


def test_removal_effect_is_null_without_conversions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        browser=[{"click_id": "c", "event_id": "e", "event_timestamp": "2025-10-01"}],
        location=[{"event_id": "e", "page_url_path": "/home"}],
        device=[{"click_id": "c", "user_custom_id": "u"}],
    )
    assert_same_rows(
        journeys.source_removal_effect(spark, data_dir), [("(direct)", None, None)]
    )


def test_removal_effect_avoids_separate_solves_for_rare_sources(
    spark, tmp_path, monkeypatch
):
    rows = [
        {
            "click_id": f"c{n}",
            "event_id": f"e{n}",
            "event_timestamp": "2025-10-01",
            "user_custom_id": f"u{n}",
            "utm_source": f"s{n}",
            "page_url_path": "/confirmation" if n % 2 else "/home",
        }
        for n in range(2000)
    ]
    monkeypatch.delattr(flow, "_take_steps")
    effects_df = journeys.source_removal_effect(
        spark, write_tables(tmp_path, browser=rows, location=rows, device=rows)
    )
    assert_same_rows(
        effects_df, [(f"s{n}", n % 2 / 1000, n % 2 / 1000) for n in range(2000)]
    )
