import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.functions.hashing import bitmap_position
from shoptrail.functions.timestamps import ZERO_DURATION, SECOND
from shoptrail.operators.windows import SlidingWindows
from shoptrail.plans import traffic, trending
from shoptrail.sources.formats import BEHAVIOR
from shoptrail.sources.shop_logs import BEHAVIOR_LOG
from tests.rows import (
    START_EPOCH_SECOND,
    create_events_df,
    create_df,
    sort_rows,
    collect_sorted_tuples,
)

# Use timestamps on both sides of the Unix epoch to cover division of negative values.
EVENT_ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from([1, 2, 3, None]),
        st.integers(-40, 40),
    ),
    min_size=8,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(EVENT_ROWS_STRATEGY, st.integers(1, 5), st.integers(1, 7))
def test_window_runs_match_naive_sliding_window_aggregation(
    spark, events, slide, overlap
):
    members_by_window = defaultdict(list)
    for key, member, second in events:
        for step in range(1, overlap + 1):
            members_by_window[
                (second // slide + step) * slide - START_EPOCH_SECOND, key
            ].append(member)
    expected = [
        (*window, len(members), len(set(members) - {None}))
        for window, members in members_by_window.items()
    ]

    events_df = create_df(
        spark,
        "key string, member long, ts timestamp",
        [(k, m, s - START_EPOCH_SECOND) for k, m, s in events],
    )
    windows = SlidingWindows(slide * overlap * SECOND, slide * SECOND)
    runs_df = windows.runs_with_distinct(
        events_df, ["key"], {"cnt": F.lit(True)}, "members", F.col("member")
    )
    assert collect_sorted_tuples(windows.expand(runs_df)) == sort_rows(expected)
    assert collect_sorted_tuples(windows.count(events_df, ["key"])) == sort_rows(
        row[:3] for row in expected
    )


def test_distinct_count_shuffle_partitions_scale_with_event_count(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.operators.windows.EVENTS_PER_TASK", 100)
    windows = SlidingWindows(2 * SECOND, SECOND)
    for event_count in (2000, 4000):
        events_df = create_df(
            spark,
            "member long, ts timestamp",
            [(index // 2, 15 + index % 2) for index in range(event_count)],
        )
        runs_df = windows.runs_with_distinct(
            events_df, [], {"cnt": F.lit(True)}, "members", F.col("member")
        )
        half = event_count // 2
        assert collect_sorted_tuples(windows.expand(runs_df)) == [
            (16, half, half),
            (17, event_count, half),
            (18, half, half),
        ]
        partition_counts = re.findall(
            r"Exchange .*, (\d+)\)",
            runs_df._jdf.queryExecution().executedPlan().toString(),
        )
        assert partition_counts == [str(event_count // 100)] * 2


@pytest.mark.parametrize(
    ("size", "slide"),
    [(7 * SECOND, 2 * SECOND), (SECOND, 2 * SECOND), (SECOND, ZERO_DURATION)],
)
def test_window_size_must_be_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(size, slide)


def test_windows_are_half_open(spark):
    views_df = create_events_df(
        spark, BEHAVIOR, [(1, 1, 1, "pv", second) for second in (0, 4.999999, 5)]
    )
    assert collect_sorted_tuples(traffic.page_views(views_df)) == [(5, 2), (10, 1)]


def test_ranking_breaks_ties_by_lowest_item_id_without_extra_rows(spark):
    views_df = create_events_df(
        spark, BEHAVIOR, [(1, item_id, 1, "pv", 0) for item_id in (10, 9, 200, 200, 11)]
    )
    ranked_df = trending.rank_hot_items(views_df)
    assert collect_sorted_tuples(ranked_df)[:4] == [
        (300, 1, 200, 2),
        (300, 2, 9, 1),
        (300, 3, 10, 1),
        (600, 1, 200, 2),
    ]
    assert collect_sorted_tuples(
        trending.format_leaderboards(ranked_df, "item_id", "views")
    )[0][1].split("\n") == [
        "time: 2024-01-01 00:05:00",
        "No1:  item_id=200  views=2",
        "No2:  item_id=9  views=1",
        "No3:  item_id=10  views=1",
    ]


def test_purchase_is_dropped_once_watermark_reaches_last_millisecond_of_window(spark):
    rows = [
        (1, 0, 1, "pv", 309.998),
        (1, 1, 1, "buy", 0),
        (1, 0, 1, "pv", 309.999),
        (1, 2, 1, "buy", 0),
    ]
    purchase_counts = collect_sorted_tuples(
        trending.count_late_purchases(create_events_df(spark, BEHAVIOR, rows))
    )
    assert purchase_counts[:4] == [
        (300, 1, 1, 0),
        (300, 2, 0, 1),
        (600, 1, 1, 0),
        (600, 2, 1, 0),
    ]


@pytest.mark.parametrize("bits", [1, 12, 29, 48])
def test_bitmap_position_matches_polynomial_hash(spark, bits):
    def polynomial_hash(user_id):
        hash_value = 0
        for character in str(user_id):
            hash_value = (hash_value * 61 + ord(character)) % 2**bits
        return hash_value

    user_ids = [0, 7, -7, 10, 1386072, 2**63 - 1, -(2**63)]
    hashed_df = create_df(spark, "id long", zip([None, *user_ids])).withColumn(
        "position", bitmap_position("id", bits)
    )
    assert collect_sorted_tuples(hashed_df) == [
        (None, None),
        *sorted((user_id, polynomial_hash(user_id)) for user_id in user_ids),
    ]


def test_visitors_with_bitmap_hash_collision_are_counted_once(spark):
    views_df = create_events_df(
        spark, BEHAVIOR, [(user_id, 1, 1, "pv", 0) for user_id in (1386072, 3000800, 5)]
    )
    assert collect_sorted_tuples(traffic.unique_visitors(views_df)) == [(3600, 3)]
    assert collect_sorted_tuples(traffic.count_bitmap_visitors(views_df)) == [(3600, 2)]
    assert collect_sorted_tuples(
        traffic.add_running_visitor_count(views_df), "seq", "uv"
    ) == [(0, 1), (1, 1), (2, 2)]


def test_ranking_pushes_down_filter_prunes_columns_and_limits_before_shuffle(
    spark, stored_logs, capsys
):
    trending.rank_hot_items(BEHAVIOR_LOG.read(spark, stored_logs)).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan
    assert "row_number(), 3, Partial" in plan
