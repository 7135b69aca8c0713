"""Compare exact model fits with NumPy references, and evaluate other models on holdout data after their cutoff."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from footfall.functions.clock import DAY_MS, HOUR_MS, WEEK_MS
from footfall.models import (
    affinity,
    anomalies,
    communities,
    forecast,
    pauses,
    propensity,
    segments,
)
from footfall.operators import skew
from footfall.plans import learning
from footfall.schemas import CART, EVENT_TYPES, PURCHASE, VIEW
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import T0, make_edge_case_events, event, make_df, read_rows


@pytest.fixture(scope="module")
def shop_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def shop_sessions(shop_dir):
    return brute_force.group_by_session(read_rows(shop_dir, "lake_events"))


def roc_auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(list(scores)).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def assert_beats_baseline(labels, probabilities, baseline_scores):
    assert probabilities.between(0, 1).all()
    assert roc_auc(labels, probabilities) > roc_auc(labels, baseline_scores)
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def collect_ranked_lists(result):
    """Collect ``(key, rank, item, score)`` rows into item sets by key, asserting consecutive ranks and descending scores."""
    rankings = defaultdict(list)
    for key, rank, item, score in sorted(collect_rows(result)):
        assert rank == len(rankings[key]) + 1 and np.isfinite(score)
        assert rank == 1 or score <= rankings[key][-1][1]
        rankings[key].append((item, score))
    assert all(len(dict(entries)) == len(entries) for entries in rankings.values())
    return {key: set(dict(entries)) for key, entries in rankings.items()}


def test_engagement_weights_match_ridge_regression(spark):
    rows = make_edge_case_events()
    cutoff = T0 + WEEK_MS
    purchases = [
        (user, time)
        for user, _, event_type, time, *_ in rows
        if event_type == PURCHASE and time is not None
    ]
    train_sessions = [
        events
        for events in brute_force.group_by_session(rows).values()
        if events[-1].time < cutoff
    ]
    features = np.array(
        [[1, *brute_force.count_by_type(events)] for events in train_sessions]
    )
    last_events = [events[-1] for events in train_sessions]
    target = [
        any(
            user == last.user and 0 < time - last.time <= WEEK_MS
            for user, time in purchases
        )
        for last in last_events
    ]
    weights = np.linalg.solve(
        features.T @ features + np.diag([0, 1, 1, 1]), features.T @ np.array(target)
    )
    expected = [
        (term, weight, len(train_sessions))
        for term, weight in zip(["intercept", *EVENT_TYPES], weights.tolist())
    ]
    assert_rows_equal(
        propensity.fit_engagement_weights(make_df(spark, rows), cutoff), expected
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_events(), [event(1, time) for time in (0, 1000, 2000, DAY_MS)]],
    ids=["many", "few"],
)
def test_gap_mixture_matches_expectation_maximisation(spark, rows):
    times_by_user = defaultdict(set)
    for user, _, _, time, *_ in rows:
        if user is not None and time is not None:
            times_by_user[user].add(time)
    gap_seconds = np.array(
        [
            (b - a) / 1000
            for times in times_by_user.values()
            for a, b in pairwise(sorted(times))
        ]
    )
    x = np.log(gap_seconds)
    posteriors = np.array([gap_seconds <= 1800, gap_seconds > 1800], dtype=float)
    initial_counts = posteriors.sum(axis=1)
    for _ in range(21):
        weight = posteriors.mean(axis=1)
        mean = posteriors @ x / posteriors.sum(axis=1)
        squared_deviations = (x - mean[:, None]) ** 2
        variance = np.maximum(
            (posteriors * squared_deviations).sum(axis=1) / posteriors.sum(axis=1), 1e-6
        )
        log_density = np.log(weight / np.sqrt(variance))[
            :, None
        ] - squared_deviations / (2 * variance[:, None])
        posteriors = np.exp(log_density - np.logaddexp(*log_density))
    expected = zip(
        pauses.COMPONENTS,
        map(int, initial_counts),
        weight.tolist(),
        mean.tolist(),
        np.sqrt(variance).tolist(),
    )
    assert_rows_equal(pauses.fit_gap_mixture(make_df(spark, rows)), expected)


def test_gap_mixture_is_empty_without_long_gaps(spark):
    assert pauses.fit_gap_mixture(
        make_df(spark, [event(1, 0), event(1, 1000)])
    ).isEmpty()


def test_purchase_propensity_beats_purchase_count_baseline(
    spark, shop_dir, shop_sessions
):
    ground_truth, prior_purchases = {}, Counter()
    for (user, _), events in sorted(shop_sessions.items()):
        added_ms = next((e.time for e in events if e.kind == CART), None)
        if added_ms is not None and added_ms >= T0:
            ground_truth[user, added_ms] = (
                any(e.kind == PURCHASE and e.time > added_ms for e in events),
                prior_purchases[user],
            )
        prior_purchases[user] += any(e.kind == PURCHASE for e in events)
    predictions = learning.purchase_propensity(spark, shop_dir).toPandas()
    labels, baseline = zip(
        *[ground_truth[key] for key in zip(predictions.user_id, predictions.added_ms)]
    )
    assert len(predictions) == len(ground_truth) and list(
        predictions.purchased
    ) == list(labels)
    assert_beats_baseline(predictions.purchased, predictions.probability, baseline)


def test_return_propensity_beats_recency_baseline(spark, shop_dir, shop_sessions):
    times_by_user = defaultdict(list)
    for (user, _), events in shop_sessions.items():
        times_by_user[user] += [e.time for e in events]
    expected = [
        (
            user,
            max(time for time in times if time < T0),
            any(T0 <= time < T0 + 2 * WEEK_MS for time in times),
        )
        for user, times in times_by_user.items()
        if min(times) < T0
    ]
    result = learning.return_propensity(spark, shop_dir)
    assert_rows_equal(result.drop("probability"), expected)
    predictions = result.toPandas()
    assert_beats_baseline(
        predictions.returned, predictions.probability, predictions.last_seen_ms
    )


def test_propensity_models_do_not_leak_future_events(spark):
    history = [
        row for row in make_edge_case_events() if row[3] is not None and row[3] < T0
    ]
    cart_adds = [event(user, T0 + DAY_MS, CART) for user in range(1, 25)]
    future_purchases = [
        event(user, T0 + DAY_MS + 1, PURCHASE) for user in range(1, 25, 2)
    ]
    for model, observed in (
        (propensity.purchase_propensity, history + cart_adds),
        (propensity.return_propensity, history),
    ):
        without_future, with_future = [
            dict(
                collect_rows(
                    model(make_df(spark, rows), T0).select("user_id", "probability")
                )
            )
            for rows in (observed, observed + future_purchases)
        ]
        assert without_future and without_future == pytest.approx(with_future, abs=1e-5)


def test_recommendations_beat_popularity_baseline(spark, shop_dir, shop_sessions):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for e in (e for events in shop_sessions.values() for e in events):
        if e.item is not None and e.kind in EVENT_TYPES:
            (train if e.time < T0 else holdout)[e.user].add(e.item)
    user_counts = Counter(item for items in train.values() for item in items)
    popular_items = sorted(user_counts, key=lambda item: (-user_counts[item], item))
    baseline = {
        user: set([item for item in popular_items if item not in items][:10])
        for user, items in train.items()
    }

    recommendations = collect_ranked_lists(learning.recommend_items(spark, shop_dir))
    for user, items in train.items():
        recommended = recommendations.setdefault(user, set())
        assert (
            len(recommended) == len(baseline[user])
            and not recommended & items
            and recommended <= user_counts.keys()
        )
    hits, baseline_hits = [
        sum(bool(recs[user] & holdout[user]) for user in train)
        for recs in (recommendations, baseline)
    ]
    assert hits > 1.2 * baseline_hits
    assert (
        sum(recommendations[user] != baseline[user] for user in train) > len(train) / 2
    )


def test_similar_items_predict_holdout_transitions(spark, shop_dir, shop_sessions):
    views = [
        e
        for events in shop_sessions.values()
        for e in events
        if e.kind == VIEW and e.item is not None
    ]
    viewers = Counter(
        item for item, _ in {(e.item, e.user) for e in views if e.time < T0}
    )
    popular_items = sorted(viewers, key=lambda item: (-viewers[item], item))[:11]
    sequences = [
        brute_force.viewed_items([e for e in events if e.time >= T0])
        for events in shop_sessions.values()
    ]
    transitions = [
        (a, b)
        for sequence in sequences
        for a, b in pairwise(sequence)
        if a != b and a in viewers and b in viewers
    ]

    similar_by_item = collect_ranked_lists(learning.similar_items(spark, shop_dir))
    assert similar_by_item.keys() == viewers.keys()
    assert all(
        len(similar) == 10 and item not in similar and similar <= viewers.keys()
        for item, similar in similar_by_item.items()
    )
    baseline_hits = sum(
        b in [item for item in popular_items if item != a][:10] for a, b in transitions
    )
    assert sum(b in similar_by_item[a] for a, b in transitions) > 3 * baseline_hits


def test_ranked_lists_are_short_only_when_candidates_are_exhausted(spark):
    rows = [event(1, item, item=item) for item in (1, 2, 3)] + [
        event(2, 0, item=4),
        event(3, 0, CART, 5),
    ]
    events = make_df(
        spark,
        rows
        + [event(4, item, PURCHASE, item) for item in range(1, 6)]
        + [event(None, 0, item=9)],
    )
    assert collect_ranked_lists(affinity.recommend_items(events)) == {
        1: {4, 5},
        2: {1, 2, 3, 5},
        3: {1, 2, 3, 4},
    }
    assert collect_ranked_lists(affinity.find_similar_items(events)) == {
        item: {1, 2, 3, 4} - {item} for item in (1, 2, 3, 4)
    }


@pytest.mark.parametrize("bestseller_share", [0.15, 0.35])
def test_communities_recover_departments_despite_bestseller_and_crawler(
    spark, bestseller_share
):
    rng = random.Random(9)
    departments = [range(first, first + 12) for first in (100, 200, 300, 400)]
    rows = [
        event(
            user,
            step,
            item=(
                1
                if rng.random() < bestseller_share
                else rng.choice(departments[user % 4])
            ),
        )
        for user in range(240)
        for step in range(10)
    ]
    rows += [
        event(-1, step, item=rng.choice(rng.choice(departments)))
        for step in range(3000)
    ]
    rows.append(event(999, 0, item=7))
    assignments = {
        row.item_id: row
        for row in communities.detect_item_communities(make_df(spark, rows)).collect()
    }
    labels = [
        {assignments[item].community_id for item in department}
        for department in departments
    ]
    assert all(len(label) == 1 for label in labels) and len(set.union(*labels)) == 4
    assert tuple(assignments[7]) == (7, 7, 1, None)
    assert assignments[1].inside_share < 0.5 < assignments[100].inside_share


def test_community_detection_logs_when_max_steps_is_reached(spark, caplog):
    events = make_df(
        spark,
        [
            event(user, step, item=user + step)
            for user in range(30)
            for step in range(3)
        ],
    )
    assert communities.detect_item_communities(events, max_steps=0).count() == 32
    assert "still improving after 0 steps" in caplog.text


def make_cross_department_views():
    """Generate views of 200 items in ten departments. 40% sample all items, so each item has edges to most departments."""
    rng = random.Random(4)
    return [
        event(
            user,
            step,
            item=(
                rng.randrange(200)
                if rng.random() < 0.4
                else user % 10 * 20 + rng.randrange(20)
            ),
        )
        for user in range(600)
        for step in range(20)
    ]


def test_final_community_detection_step_avoids_shuffling_most_edges(
    spark, configure, shuffled_rows, caplog
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    caplog.set_level("INFO", communities.logger.name)
    events = make_df(spark, make_cross_department_views())
    edge_count = affinity.build_item_edges(events).count()
    shuffled_rows()
    assert (
        len(
            {
                row.community_id
                for row in communities.detect_item_communities(events).collect()
            }
        )
        == 10
    )
    full_run_shuffled_rows, (_, steps) = shuffled_rows(), caplog.records[-1].args
    communities.detect_item_communities(events, max_steps=steps - 1).collect()
    assert full_run_shuffled_rows - shuffled_rows() < edge_count / 2


def test_communities_do_not_depend_on_hot_key_threshold(spark, monkeypatch):
    rows, _, weights = make_skewed_browsing_data()
    baseline = sorted(
        collect_rows(communities.detect_item_communities(make_df(spark, rows)))
    )
    normalized = weights / np.sqrt(np.outer(weights.sum(axis=1), weights.sum(axis=1)))
    labels = np.array([row[1] for row in baseline])
    intra_community_share = (normalized * (labels[:, None] == labels)).sum(
        axis=1
    ) / normalized.sum(axis=1)
    assert [row[3] for row in baseline] == pytest.approx(intra_community_share)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 30)
    assert_rows_equal(
        communities.detect_item_communities(make_df(spark, rows)), baseline
    )


@pytest.mark.parametrize("hot_rows", [50, skew.HOT_KEY_ROWS])
def test_edge_weights_use_distinct_in_session_transitions_per_user(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    rows = make_edge_case_events()
    transitions_by_user = defaultdict(set)
    weights = Counter()
    for (user, _), events in brute_force.group_by_session(rows).items():
        transitions_by_user[user] |= {
            (a, b) for a, b in pairwise(brute_force.viewed_items(events)) if a != b
        }
    for transitions in transitions_by_user.values():
        for a, b in transitions:
            weights.update(
                dict.fromkeys(
                    [(a, b), (b, a)],
                    affinity.VOTE_SCALE / (affinity.VOTE_SCALE + len(transitions)),
                )
            )
    assert_rows_equal(
        affinity.build_item_edges(make_df(spark, rows)),
        [(*edge, weight) for edge, weight in weights.items()],
    )


def test_segments_are_compact_and_converged(spark, shop_dir):
    users = learning.user_segments(spark, shop_dir).toPandas()
    points = np.log1p(users[list(segments.FEATURE_COLUMNS)].to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = [points[users.segment == segment] for segment in range(5)]
    quintiles = np.array_split(points[points.sum(axis=1).argsort()], 5)
    nearest_centroid = np.array(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    ).argmin(axis=0)
    inertia, baseline_inertia = [
        sum(len(group) * group.var(axis=0).sum() for group in groups)
        for groups in (clusters, quintiles)
    ]
    assert (
        all(map(len, clusters))
        and (nearest_centroid == users.segment).mean() >= 0.95
        and inertia < baseline_inertia
    )


@pytest.mark.parametrize("kinds", [1, 3, 12])
def test_segments_with_mostly_identical_features(spark, kinds):
    rows = [(user, 1, 0.0, 3**user if user < kinds else 1, 0, 0) for user in range(200)]
    totals = spark.createDataFrame(rows, ["user_id", *segments.FEATURE_COLUMNS])
    actual = collect_rows(
        segments.segment_users(totals).select("total_views", "segment").distinct()
    )
    assert len(actual) == kinds and {segment for _, segment in actual} == set(
        range(min(kinds, 5))
    )


def test_forecast_beats_seasonal_naive_baseline(spark, shop_dir):
    result = learning.forecast_hourly_events(spark, shop_dir).toPandas()
    hourly_counts = Counter(
        int(row[-1].timestamp()) // 3600 * HOUR_MS
        for row in read_rows(shop_dir, "lake_events")
    )
    assert sorted(result.hour_ms) == [
        T0 + WEEK_MS + hour * HOUR_MS for hour in range(168)
    ]
    assert list(result.actual) == [hourly_counts[hour] for hour in result.hour_ms]
    assert list(result.baseline) == [
        hourly_counts[hour - WEEK_MS] for hour in result.hour_ms
    ]
    assert (result.forecast - result.actual).abs().mean() < (
        result.baseline - result.actual
    ).abs().mean()


def test_forecast_ignores_past_spike_and_target_week(spark):
    def make_events(day, hour, count):
        return [event(None, None, landed_ms=T0 + day * DAY_MS + hour * HOUR_MS)] * count

    history = [
        row
        for day in range(-21, 0)
        for row in make_events(day, 9, 1) + make_events(day, 20, 3)
    ]
    result = forecast.forecast_week(
        make_df(spark, history + make_events(-7, 3, 50) + make_events(0, 5, 80)), T0
    ).orderBy("hour_ms")
    assert [row.forecast for row in result.collect()] == [
        {9: 1, 20: 3}.get(hour % 24, 0) for hour in range(168)
    ]


def test_forecast_has_no_lookback_limit(spark):
    rows = [event(None, None, landed_ms=T0 - 100 * WEEK_MS + 9 * HOUR_MS)] * 4
    result = forecast.forecast_week(make_df(spark, rows), T0)
    assert_rows_equal(result.where("forecast > 0"), [(T0 + 9 * HOUR_MS, 0, 0, 4.0)])


def test_anomaly_score_is_not_capped(spark):
    sizes = {-1: 4, -2: 2} | dict.fromkeys(range(2**14 - 2), 1)
    events = make_df(
        spark,
        [
            event(user, 0, item=None)
            for user, size in sizes.items()
            for _ in range(size)
        ],
    )
    outliers = anomalies.score_session_anomalies(events).where("score > 0")
    assert_rows_equal(
        outliers.select("user_id", "score", "main_signal"),
        [(-1, 14.0, "size"), (-2, 13.0, "size")],
    )


def test_slow_bots_score_higher_than_shoppers(spark):
    rng = random.Random(10)
    rows = [event(None, 0), event(1, None), event(5000, 0, None, None)]
    for user in range(600):
        time = 0
        for _ in range(rng.randint(1, 20)):
            time += int(1000 * rng.lognormvariate(3.5, 0.9))
            rows.append(
                event(
                    user, time, CART if rng.random() < 0.1 else VIEW, rng.randrange(15)
                )
            )
    bot_ids = {-1, -2, -3}
    rows += [
        event(user, step * 45_000, item=rng.randrange(10_000))
        for user in bot_ids
        for step in range(15)
    ]

    scored = (
        anomalies.score_session_anomalies(make_df(spark, rows))
        .orderBy("score", ascending=False)
        .collect()
    )
    assert len(scored) == len(brute_force.group_by_session(rows))
    assert {row.user_id for row in scored[:3]} == bot_ids
    assert {row.main_signal for row in scored[:3]} <= {"steady_rhythm", "odd_route"}


def make_skewed_browsing_data():
    """Return events, view sequences and edge weights for 60 items with skewed popularity. One user views nearly all items."""
    rng = random.Random(11)
    sequences = {
        user: [int(60 * rng.random() ** 2) for _ in range(rng.randint(1, 25))]
        for user in range(120)
    }
    sequences[-1] = list(range(55))
    weights = np.zeros((60, 60))
    for sequence in sequences.values():
        transitions = {(a, b) for a, b in pairwise(sequence) if a != b}
        for a, b in transitions:
            weights[[a, b], [b, a]] += affinity.VOTE_SCALE / (
                affinity.VOTE_SCALE + len(transitions)
            )
    rows = [
        event(user, step, item=item)
        for user, sequence in sequences.items()
        for step, item in enumerate(sequence)
    ]
    return (
        rows + [event(None, 0), event(1, None), event(1, 0, item=None)],
        sequences,
        weights,
    )


def assert_top_scores(result, scores):
    """Assert that each key's ranked list holds its top ten ``scores``. NaN marks excluded items."""
    actual_scores = defaultdict(list)
    for key, _, item, score in sorted(collect_rows(result)):
        assert score == pytest.approx(scores[key][item])
        actual_scores[key].append(score)
    for key, row in scores.items():
        assert actual_scores[key] == pytest.approx(
            sorted(row[~np.isnan(row)], reverse=True)[:10]
        )


def test_similar_items_match_exhaustive_two_hop_search(spark):
    rows, _, weights = make_skewed_browsing_data()
    normalized = weights / weights.sum(axis=1, keepdims=True)
    scores = np.maximum(
        normalized * affinity.DIRECT_LINK_WEIGHT,
        (normalized[:, :, None] * normalized[None]).max(axis=1),
    )
    np.fill_diagonal(scores, np.nan)
    assert_top_scores(
        affinity.find_similar_items(make_df(spark, rows)), dict(enumerate(scores))
    )


@pytest.mark.parametrize("first_look", [1, 12])
def test_recommendations_match_exhaustive_scoring(spark, first_look, monkeypatch):
    monkeypatch.setattr(affinity, "DOUBT_MOVES", 2)
    rows, sequences, weights = make_skewed_browsing_data()
    smoothed_weights = weights / (weights.sum(axis=1, keepdims=True) + 2)
    interests = {
        user: np.log1p(np.bincount(sequence, minlength=60))
        for user, sequence in sequences.items()
    }
    user_counts = sum(interest > 0 for interest in interests.values())
    scores = {}
    for user, interest in interests.items():
        affinity_scores = (interest[:, None] / interest.max() * smoothed_weights).max(
            axis=0
        )
        scores[user] = np.where(
            interest > 0,
            np.nan,
            np.maximum(affinity_scores, user_counts / user_counts.sum()),
        )
    assert_top_scores(
        affinity.recommend_items(make_df(spark, rows), first_look=first_look), scores
    )


def test_recommendations_do_not_depend_on_estimated_score_threshold(spark, monkeypatch):
    monkeypatch.setattr(affinity, "DOUBT_MOVES", 2)
    events = make_df(spark, make_skewed_browsing_data()[0])
    results = []
    for margin in (0.2, 1000):
        monkeypatch.setattr(affinity, "_OFFER_MARGIN", margin)
        results.append(collect_rows(affinity.recommend_items(events).drop("item_id")))
    assert_rows_equal(*results)


def test_low_scoring_candidates_are_pruned_before_shuffle(spark, shuffled_rows):
    rows = make_cross_department_views()
    user_item_count = len({row[:2] for row in rows})
    shuffled_row_counts = []
    for first_look in (20, 60):
        assert (
            len(
                affinity.recommend_items(
                    make_df(spark, rows), first_look=first_look
                ).collect()
            )
            == 6000
        )
        shuffled_row_counts.append(shuffled_rows())
    assert shuffled_row_counts[1] - shuffled_row_counts[0] < 2 * user_item_count
