"""Tests that sketch-based estimates stay within their documented error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from shoptrail.jobs.run import Run
from shoptrail.jobs.traffic import new_visitors
from shoptrail.queries import orders, traffic, trending
from shoptrail.sources.formats import BEHAVIOR, ORDER
from shoptrail.sources.readers import ParquetFiles
from shoptrail.sources.shop_logs import BEHAVIOR_LOG, ORDER_LOG
from tests.rows import create_events_df, collect_sorted_tuples

SECONDS_PER_DAY = 86_400


def offset_to_date(offset_seconds):
    return date(2024, 1, 1) + timedelta(days=offset_seconds // SECONDS_PER_DAY)


def is_close(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.fixture(scope="module")
def crowded_logs(spark, tmp_path_factory):
    """Write high-cardinality logs with more users, items and orders per day than any sketch can count exactly."""
    folder = str(tmp_path_factory.mktemp("crowded"))
    rng = random.Random(8)
    view_rows = [
        (
            rng.randrange(60_000),
            int(10 ** (6 * rng.random())),
            rng.randrange(2),
            "pv",
            rng.randrange(3) * SECONDS_PER_DAY,
        )
        for _ in range(120_000)
    ]
    edge_case_rows = [
        (None, 1, 1, "pv", 0),
        (1, None, None, "pv", -9000 * SECONDS_PER_DAY),
        (1, 1, 1, "pv", None),
        (-1, 1, 1, "PV", 0),
    ]
    create_events_df(spark, BEHAVIOR, view_rows + edge_case_rows).write.parquet(
        BEHAVIOR_LOG.source(folder).path
    )
    order_rows = [(order_id, "create", None, 0) for order_id in range(40_000)]
    order_rows += [
        (order_id, "pay", "t", rng.randrange(-500, 900_000) / 8)
        for order_id in [*range(100, 40_100), None, 200]
    ]
    create_events_df(spark, ORDER, order_rows).write.parquet(
        ORDER_LOG.source(folder).path
    )
    return folder


@pytest.fixture(scope="module", params=["stored_logs", "crowded_logs"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def views(spark, folder):
    views_df = BEHAVIOR_LOG.read(spark, folder).filter(
        "behavior = 'pv' AND ts IS NOT NULL"
    )
    return collect_sorted_tuples(views_df, "ts", "user_id", "item_id", "category_id")


def assert_group_estimates_close(result_df, visitors_by_group):
    actual = {
        tuple(group): (pv, uv) for *group, pv, uv in collect_sorted_tuples(result_df)
    }
    assert actual.keys() == visitors_by_group.keys()
    for group, user_ids in visitors_by_group.items():
        assert actual[group][0] == len(user_ids)
        assert is_close(actual[group][1], len(set(user_ids)))


def test_hourly_unique_visitors_are_within_error_bound(spark, folder, views):
    visitors_by_hour = defaultdict(list)
    for ts, user_id, _, _ in views:
        if user_id is not None:
            visitors_by_hour[((ts // 3600 + 1) * 3600,)].append(user_id)
    assert_group_estimates_close(
        traffic.approx_unique_visitors(spark, folder), visitors_by_hour
    )


def test_visitor_summary_rollup_is_within_error_bound(spark, folder, views):
    visitors_by_group = defaultdict(list)
    for ts, user_id, _, category_id in views:
        if user_id is not None and category_id is not None:
            for group in (
                (offset_to_date(ts), category_id),
                (offset_to_date(ts), None),
                (None, category_id),
                (None, None),
            ):
                visitors_by_group[group].append(user_id)
    assert_group_estimates_close(
        traffic.visitor_summary_rollup(spark, folder), visitors_by_group
    )


def test_new_visitors_are_never_overcounted(spark, folder, views):
    visitors_by_day = defaultdict(set)
    for ts, user_id, _, _ in views:
        if user_id is not None:
            visitors_by_day[offset_to_date(ts)].add(user_id)
    actual = collect_sorted_tuples(traffic.approx_new_visitors(spark, folder))
    assert [row[:2] for row in actual] == [
        (day, len(user_ids)) for day, user_ids in visitors_by_day.items()
    ]
    seen = set()
    for day, _, estimate in actual:
        exact = len(visitors_by_day[day] - seen)
        assert 0 <= exact - estimate <= max(0.02 * exact, 2)
        seen |= visitors_by_day[day]


def test_new_visitors_job_resumes_from_persisted_state(spark, tmp_path):
    def run_for_day(day, user_ids):
        path = str(tmp_path / f"day{day}")
        create_events_df(
            spark,
            BEHAVIOR,
            [(user_id, 1, 1, "pv", day * SECONDS_PER_DAY) for user_id in user_ids],
        ).write.mode("ignore").parquet(path)
        run = Run(spark, str(tmp_path / "out")).execute(
            new_visitors, ParquetFiles(path)
        )
        return collect_sorted_tuples(run.result("new_visitors"))

    run_for_day(0, range(10))
    expected = [(offset_to_date(0), 10, 10), (offset_to_date(SECONDS_PER_DAY), 7, 2)]
    assert run_for_day(1, range(5, 12)) == expected
    assert run_for_day(1, range(5, 12)) == expected


def test_late_visitors_are_merged_into_open_days_and_reported_for_finalized_days(
    spark, tmp_path_factory
):
    output_dir = str(tmp_path_factory.mktemp("out"))

    def run_batch(*visits):
        path = str(tmp_path_factory.mktemp("delivery") / "events")
        create_events_df(
            spark,
            BEHAVIOR,
            [(user_id, 1, 1, "pv", day * SECONDS_PER_DAY) for day, user_id in visits],
        ).write.parquet(path)
        return Run(spark, output_dir).execute(new_visitors, ParquetFiles(path))

    run_batch((0, 0), (1, 1))
    run = run_batch((0, 1), *((1, user_id) for user_id in range(2, 52)), (2, 0))
    assert collect_sorted_tuples(run.result("new_visitors"), "uv", "new_estimate") == [
        (1, 0),
        (2, 2),
        (51, 50),
    ]
    run = run_batch((0, 99), (2, 99))
    assert collect_sorted_tuples(run.result("late_visitors")) == [
        (offset_to_date(0), 1)
    ]
    assert collect_sorted_tuples(run.result("new_visitors"), "uv", "new_estimate") == [
        (2, 0),
        (2, 2),
        (51, 50),
    ]


def test_approx_hot_items_finds_heavy_hitters_within_error_bound(spark, folder, views):
    exact_counts = Counter(
        (offset_to_date(ts), item_id)
        for ts, _, item_id, _ in views
        if item_id is not None
    )
    daily_totals = Counter(day for day, _ in exact_counts.elements())
    actual = collect_sorted_tuples(trending.approx_hot_items(spark, folder))
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    } <= {row[:2] for row in actual}
    for day, item_id, estimate, day_views in actual:
        assert day_views == daily_totals[day]
        assert (
            exact_counts[day, item_id]
            >= 0.005 * day_views
            >= abs(estimate - exact_counts[day, item_id])
        )


def test_pay_delay_quantiles_are_within_rank_error_bound(spark, folder):
    first_event_ts = {}
    for ts, order_id, event_type in collect_sorted_tuples(
        ORDER_LOG.read(spark, folder).select("ts", "order_id", "event_type").dropna()
    ):
        first_event_ts.setdefault((order_id, event_type), ts)
    delays_by_day = defaultdict(list)
    for (order_id, event_type), ts in first_event_ts.items():
        if (
            event_type == "create"
            and first_event_ts.get((order_id, "pay"), -math.inf) >= ts
        ):
            delays_by_day[offset_to_date(ts)].append(
                first_event_ts[order_id, "pay"] - ts
            )
    actual = collect_sorted_tuples(orders.pay_delay_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (day, len(delays)) for day, delays in delays_by_day.items()
    ]
    for day, count, *estimates in actual:
        sorted_delays = sorted(delays_by_day[day])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted_delays[min_rank - 1 : max_rank]
