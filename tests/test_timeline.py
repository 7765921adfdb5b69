import random

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import SECOND
from shoptrail.operators.ranking import first_n
from shoptrail.operators.temporal_joins import asof_join, count_following, interval_join
from shoptrail.operators.timeline import (
    Timeline,
    cumulative_max,
    cumulative_count,
    cumulative_min,
    nearest_non_null,
)
from shoptrail.session import settings
from tests.rows import create_df, sort_rows, collect_sorted_tuples

COLUMNS = "key string, ts timestamp, seq long, value long"


def generate_random_rows(seed, count=600):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", None, f"cold{rng.randrange(30)}"]),
            rng.choice([5, rng.randrange(-60, 60)]),
            seq,
            rng.randrange(1000) if rng.random() < 0.05 else None,
        )
        for seq in rng.sample(range(-(10**15), 10**15), count)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("seq_type", ["long", "string"])
def test_cumulative_aggregates_match_sequential_scan_per_key(
    spark, keys, ahead, seq_type
):
    rows = [
        (key, ts, seq if seq_type == "long" else f"é{seq}", value)
        for key, ts, seq, value in generate_random_rows(1)
    ]
    timeline = Timeline.of(
        create_df(spark, COLUMNS.replace("seq long", f"seq {seq_type}"), rows), keys
    )
    value = F.col("value")
    scan = timeline.following if ahead else timeline.preceding
    result_df = scan(
        n=cumulative_count(value.isNotNull()),
        high=cumulative_max(value),
        low=cumulative_min(value),
        near=nearest_non_null(value),
    ).rows

    seen_by_key, expected = {}, []
    for key, _, seq, row_value in sorted(rows, key=lambda row: row[1:3], reverse=ahead):
        seen = seen_by_key.setdefault(key if keys else "all", [])
        expected.append(
            (
                seq,
                len(seen),
                max(seen, default=None),
                min(seen, default=None),
                seen[-1] if seen else None,
            )
        )
        if row_value is not None:
            seen.append(row_value)
    assert collect_sorted_tuples(
        result_df, "seq", "n", "high", "low", "near"
    ) == sort_rows(expected)


def test_skewed_key_with_identical_timestamps_is_spread_across_partitions(spark):
    skewed_df = spark.range(60_000).select(
        F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key"),
        F.timestamp_seconds(F.lit(0)).alias("ts"),
        F.col("id").alias("seq"),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts_df = (
            Timeline.of(skewed_df, ["key"])
            .preceding(n=cumulative_count(F.lit(True)))
            .rows
        )
        partition_stats = (
            counts_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("n").alias("n"))
            .collect()
        )
    assert max(stats.n for stats in partition_stats) == 29_999
    assert max(stats.rows for stats in partition_stats) < 15_000


def test_empty_dataframe_produces_empty_timeline(spark):
    assert (
        collect_sorted_tuples(
            Timeline.of(create_df(spark, COLUMNS, []), ["key"])
            .preceding(n=cumulative_count(F.lit(True)))
            .rows
        )
        == []
    )


def test_first_n_returns_same_rows_above_window_group_limit_threshold(spark):
    df = create_df(spark, COLUMNS, generate_random_rows(2))
    expected = collect_sorted_tuples(first_n(df, ["key"], 90))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert collect_sorted_tuples(first_n(df, ["key"], 90)) == expected


@pytest.fixture(scope="module")
def sides():
    return [[row for row in generate_random_rows(seed) if row[0]] for seed in (3, 4)]


def test_asof_join_finds_backward_and_forward_matches(spark, sides):
    left, right = sides
    joined_df = asof_join(
        create_df(spark, COLUMNS, left),
        create_df(spark, COLUMNS, right),
        ["key"],
        F.col("seq"),
        "a",
        "b",
    )
    expected = []
    for key, ts, seq, _ in left:
        candidates = [row[1:3] for row in right if row[0] == key]
        before = max(
            (candidate for candidate in candidates if candidate[0] <= ts),
            default=(None, None),
        )
        after = min(
            (candidate for candidate in candidates if candidate[0] > ts),
            default=(None, None),
        )
        expected.append((seq, before[1], after[1]))
    assert collect_sorted_tuples(joined_df, "seq", "a", "b") == sort_rows(expected)


def test_count_following_includes_start_and_excludes_end(spark, sides):
    left, right = sides
    counts_df = count_following(
        create_df(spark, COLUMNS, left),
        create_df(spark, COLUMNS, right),
        ["key"],
        9 * SECOND,
        "n",
    )
    expected = [
        (seq, sum(row[0] == key and ts <= row[1] < ts + 9 for row in right))
        for key, ts, seq, _ in left
    ]
    assert collect_sorted_tuples(counts_df, "seq", "n") == sort_rows(expected)


@pytest.mark.parametrize(("lower", "upper"), [(-5, 5), (0, 0), (2, 3), (-7, -1)])
def test_interval_join_returns_each_matching_pair_once(spark, sides, lower, upper):
    left, right = sides
    right_df = create_df(
        spark, "key string, other_ts timestamp, other long, unused long", right
    )
    joined_df = interval_join(
        create_df(spark, COLUMNS, left),
        right_df,
        "key",
        "ts",
        "other_ts",
        lower * SECOND,
        upper * SECOND,
    )
    expected = [
        (a[2], b[2])
        for a in left
        for b in right
        if a[0] == b[0] and lower <= b[1] - a[1] <= upper
    ]
    assert collect_sorted_tuples(joined_df, "seq", "other") == sort_rows(expected)
