"""Evaluate each model on held-out days or users and check that it handles insufficient data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.models import propensity
from shoptrail.models.click_bots import compute_bot_scores
from shoptrail.models.forecast import filter_category_views, forecast_page_views
from shoptrail.models.holdout import is_before_day, get_last_event_day
from shoptrail.models.recommendations import PRIOR_ITEMS, recommend
from shoptrail.models.segments import segment_shoppers
from shoptrail.queries import marketing, shoppers, traffic
from shoptrail.sources.formats import AD_CLICK, BEHAVIOR
from shoptrail.sources.shop_logs import BEHAVIOR_LOG
from tests.rows import START_EPOCH_DAY, create_events_df, collect_sorted_tuples

SECONDS_PER_DAY = 86_400
ROWS_WITH_NULLS = [
    (None, 1, 1, "buy", 0),
    (1, None, None, None, 0),
    (1, 1, 1, "pv", None),
]


def compute_auc(labeled_scores):
    positives, negatives = (
        np.array([score for score, label in labeled_scores if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_propensity_ranks_holdout_buyers_above_non_buyers(spark, stored_logs):
    predictions = collect_sorted_tuples(
        shoppers.purchase_propensity(spark, stored_logs)
    )
    events = BEHAVIOR_LOG.read(spark, stored_logs).dropna(subset=["user_id", "ts"])
    is_before_holdout = is_before_day(get_last_event_day(events))
    buyers = set(
        collect_sorted_tuples(
            events.filter(~is_before_holdout & F.col("behavior").contains("buy")),
            "user_id",
        )
    )
    known_users = collect_sorted_tuples(
        events.filter(is_before_holdout).select("user_id").distinct()
    )
    assert [(user, bought) for user, _, bought in predictions] == [
        (*user, user in buyers) for user in known_users
    ]
    assert all(0 <= score <= 1 for _, score, _ in predictions)
    assert compute_auc([row[1:] for row in predictions]) >= 0.65


def test_propensity_has_no_leakage_from_scoring_day(spark):
    rng = random.Random(9)
    history_rows = [
        (
            rng.randrange(40),
            1,
            1,
            rng.choice(["pv", "pv", "buy"]),
            rng.randrange(4 * SECONDS_PER_DAY),
        )
        for _ in range(300)
    ]

    def compute_scores(scoring_day_rows):
        daily_activity = propensity.aggregate_daily_activity(
            create_events_df(
                spark, BEHAVIOR, history_rows + ROWS_WITH_NULLS + scoring_day_rows
            )
        )
        return dict(
            collect_sorted_tuples(
                propensity.train(daily_activity, START_EPOCH_DAY + 4).score(
                    daily_activity, START_EPOCH_DAY + 4
                ),
                "user_id",
                "score",
            )
        )

    assert compute_scores(
        [(user, 1, 1, "buy", 4 * SECONDS_PER_DAY) for user in range(20, 60)]
    ) == pytest.approx(compute_scores([]), abs=1e-9)


@pytest.mark.parametrize("days", [[0, 1], [0, 1, 2]])
def test_propensity_handles_training_data_without_purchases(spark, days):
    daily_activity = propensity.aggregate_daily_activity(
        create_events_df(
            spark, BEHAVIOR, [(1, 1, 1, "pv", day * SECONDS_PER_DAY) for day in days]
        )
    )
    scoring_day = START_EPOCH_DAY + days[-1]
    [(user, score, bought)] = collect_sorted_tuples(
        propensity.train(daily_activity, scoring_day).score(daily_activity, scoring_day)
    )
    assert (user, bought) == (1, False)
    assert 0 < score <= 0.5


def collect_validated_recommendations(recommendations, history):
    """Return recommended and seen items per user, asserting each list is complete, ranked and excludes seen items."""
    seen_by_user = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, item in collect_sorted_tuples(
        history.select("user_id", "item_id").dropna()
    ):
        seen_by_user[user].add(item)
    catalogue = set().union(*seen_by_user.values())
    for user, *entry in collect_sorted_tuples(recommendations):
        recs_by_user[user].append(entry)
    assert recs_by_user.keys() <= seen_by_user.keys()
    for user, seen_items in seen_by_user.items():
        ranks, items, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(catalogue - seen_items)) + 1))
        assert len(set(items) & (catalogue - seen_items)) == len(items)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        user: [entry[1] for entry in entries] for user, entries in recs_by_user.items()
    }, seen_by_user


def test_recommendations_outperform_popularity_baseline(spark, stored_logs):
    events = BEHAVIOR_LOG.read(spark, stored_logs).dropna(
        subset=["user_id", "item_id", "ts"]
    )
    is_before_holdout = is_before_day(get_last_event_day(events))
    recs_by_user, seen_by_user = collect_validated_recommendations(
        shoppers.item_recommendations(spark, stored_logs),
        events.filter(is_before_holdout),
    )
    holdout_pairs = set(
        collect_sorted_tuples(events.filter(~is_before_holdout), "user_id", "item_id")
    )
    item_user_counts = Counter(
        item for items in seen_by_user.values() for item in items
    )
    items_by_popularity = sorted(
        item_user_counts, key=lambda item: (-item_user_counts[item], item)
    )
    baseline_recs = {
        user: [item for item in items_by_popularity if item not in seen_items][:10]
        for user, seen_items in seen_by_user.items()
    }

    def count_hits(recs):
        return sum(
            (user, item) in holdout_pairs
            for user, items in recs.items()
            for item in items
        )

    assert count_hits(recs_by_user) > 1.2 * count_hits(baseline_recs)


def test_recommendations_match_brute_force_ranking(spark):
    rng = random.Random(9)
    seen_by_user = {
        user: {int(400 * rng.random() ** 2) for _ in range(rng.randint(1, 150))}
        for user in range(60)
    }
    rows = [
        (user, item, item % 9, "pv", 0)
        for user, items in seen_by_user.items()
        for item in items
    ]
    item_user_counts = Counter(item for _, item, *_ in rows)
    category_counts = Counter(category for _, _, category, *_ in rows)
    recs_by_user, _ = collect_validated_recommendations(
        recommend(create_events_df(spark, BEHAVIOR, rows)),
        create_events_df(spark, BEHAVIOR, rows),
    )
    for user, seen_items in seen_by_user.items():
        user_category_counts = Counter(item % 9 for item in seen_items)
        weights = {
            item: user_category_counts[item % 9] * count / category_counts[item % 9]
            + PRIOR_ITEMS * count / len(rows)
            for item, count in item_user_counts.items()
        }
        assert (
            recs_by_user[user]
            == sorted(
                item_user_counts.keys() - seen_items,
                key=lambda item: (-weights[item], item),
            )[:10]
        )


def test_recommends_remaining_items_to_user_who_has_seen_almost_all(spark):
    seen_counts = {1: 1100, 2: 1097, 3: 1085, 4: 1}
    rows = [
        (user, item, item % 3 or None, "pv", 0)
        for user, count in seen_counts.items()
        for item in range(count)
    ]
    history = create_events_df(spark, BEHAVIOR, rows + ROWS_WITH_NULLS)
    recs_by_user, _ = collect_validated_recommendations(recommend(history), history)
    assert sorted(recs_by_user[2]) == [1097, 1098, 1099]


def test_segments_are_compact_and_converged(spark, stored_logs):
    rows = np.array(
        collect_sorted_tuples(shoppers.shopper_segments(spark, stored_logs))
    )
    features = np.log1p(rows[:, 1:5])
    segments = rows[:, 5]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_distinct_feature_vectors_than_segments(spark):
    rows = [
        (1, 1, 1, "pv", None),
        (2, None, 1, "pv", 0),
        (3, 1, 1, None, 0),
        (None, 1, 1, "buy", 0),
    ]
    actual = collect_sorted_tuples(
        segment_shoppers(create_events_df(spark, BEHAVIOR, rows))
    )
    assert actual == [(1, 1, 0, 0, 0, 1), (2, 1, 0, 0, 0, 1), (3, 0, 0, 0, 0, 0)]


def test_forecast_outperforms_hourly_mean_baseline(spark, stored_logs):
    views = filter_category_views(BEHAVIOR_LOG.read(spark, stored_logs))
    holdout_day = get_last_event_day(views)
    prior_week_counts = dict(
        collect_sorted_tuples(
            views.filter(is_before_day(holdout_day) & ~is_before_day(holdout_day - 7))
            .groupBy("category_id")
            .count()
        )
    )
    rows = collect_sorted_tuples(
        traffic.page_view_forecast(spark, stored_logs),
        "category_id",
        "forecast",
        "actual",
    )
    assert (
        sum(actual for _, _, actual in rows)
        == views.filter(~is_before_day(holdout_day)).count()
    )
    total_abs_error = sum(abs(forecast - actual) for _, forecast, actual in rows)
    assert total_abs_error < sum(
        abs(prior_week_counts.get(category, 0) / 168 - actual)
        for category, _, actual in rows
    )


def test_forecast_reproduces_daily_seasonality_without_leakage(spark):
    seasonal_rows = [
        (1, 1, 7, "pv", day * SECONDS_PER_DAY + hour * 3600)
        for day in range(3)
        for hour in (9, 9, 20)
    ]
    other_rows = [
        (1, 1, 8, "pv", -400 * SECONDS_PER_DAY),
        (1, 1, 9, "pv", 3 * SECONDS_PER_DAY),
        *[(1, 1, 7, "pv", 3 * SECONDS_PER_DAY)] * 50,
    ]
    rows = collect_sorted_tuples(
        forecast_page_views(
            create_events_df(
                spark, BEHAVIOR, seasonal_rows + other_rows + ROWS_WITH_NULLS
            ),
            START_EPOCH_DAY + 3,
        )
    )
    assert [row[0] for row in rows] == [7] * 24 + [8] * 24
    nonzero_hours = [
        ((window_end - 3 * SECONDS_PER_DAY) / 3600, round(forecast, 9), actual)
        for _, window_end, forecast, actual in rows
        if forecast + actual
    ]
    assert nonzero_hours == [(1, 0, 50), (10, 2, 0), (21, 1, 0)]


def test_bots_below_click_cap_get_highest_scores(spark):
    rng = random.Random(10)
    human_clicks = [
        (user, rng.randrange(30), "p", "c", rng.randrange(5 * SECONDS_PER_DAY))
        for user in range(200)
        for _ in range(rng.randrange(1, 15))
    ]
    fast_bot_clicks = [(-1, 3, "p", "c", second) for second in range(60)]
    slow_bot_clicks = [(-2, 4, "p", "c", step * 1000) for step in range(400)]
    clicks = create_events_df(
        spark,
        AD_CLICK,
        human_clicks
        + fast_bot_clicks
        + slow_bot_clicks
        + [(None, 1, "p", "c", 0), (5, None, None, None, None)],
    )
    behavior_events = create_events_df(
        spark,
        BEHAVIOR,
        [(rng.randrange(200), 1, 1, "pv", 0) for _ in range(3000)] + ROWS_WITH_NULLS,
    )
    scores = dict(
        collect_sorted_tuples(
            compute_bot_scores(clicks, behavior_events), "user_id", "score"
        )
    )
    assert {user for user, score in scores.items() if score > 0.5} == {-1, -2}
    assert all(0 <= score < 1 for score in scores.values())


def test_unsupervised_bot_scores_identify_blacklisted_users(spark, stored_logs):
    blacklisted_users = set(
        collect_sorted_tuples(marketing.ad_blacklist(spark, stored_logs), "user_id")
    )
    scores = collect_sorted_tuples(
        marketing.click_bot_scores(spark, stored_logs), "user_id", "score"
    )
    assert (
        compute_auc([(score, (user,) in blacklisted_users) for user, score in scores])
        > 0.99
    )
