"""Tests for streaming jobs: output timing, state eviction and crash recovery.

All log lines, including the malformed ones, are synthetic.
"""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.functions.timestamps import HOUR, SECOND
from shoptrail.jobs import feeds, logins, marketing, orders, traffic, trending
from shoptrail.jobs.run import Mode, OnMalformed, Run
from shoptrail.operators.windows import SlidingWindows
from shoptrail.queries.traffic import (
    stream_page_views_drop_late,
    stream_unique_visitors,
)
from shoptrail.session import CLUSTER_STREAM_SETTINGS, settings
from shoptrail.sinks.tables import Table
from shoptrail.sources.formats import AD_CLICK, BEHAVIOR
from shoptrail.sources.readers import ParquetFiles, TextFiles
from shoptrail.sources.shop_logs import BEHAVIOR_LOG
from shoptrail.streaming.deadlines import BUCKETS_PER_PARTITION
from tests.rows import START_EPOCH_SECOND, create_events_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_partitions")


class StreamingJobHarness:
    """Run a streaming job on directories of log files, restarting it for each new batch of input."""

    def __init__(self, spark, folder, job, inputs=1, **parameters):
        self.spark = spark
        self.job = job
        self.parameters = parameters
        self.output = str(folder / "out")
        self.folders = [folder / f"logs{index}" for index in range(inputs)]
        self.files = 0
        for input_dir in self.folders:
            input_dir.mkdir()

    def land(self, *lines_per_input):
        """Write one log file per input. A trailing ``@<seconds>`` on a line gives its event time offset."""
        for folder, lines in zip(self.folders, lines_per_input):
            self.files += 1
            parts = (line.partition("@") for line in lines)
            temp_file = folder / "_draft"
            temp_file.write_text(
                "".join(
                    f"{text},{START_EPOCH_SECOND + int(ts)}\n" if ts else f"{text}\n"
                    for text, _, ts in parts
                )
            )
            os.utime(
                temp_file,
                (START_EPOCH_SECOND + self.files, START_EPOCH_SECOND + self.files),
            )
            temp_file.rename(folder / f"{self.files:03}.log")

    def run(self, mode=Mode.CATCH_UP, **options):
        sources = (TextFiles(str(folder)) for folder in self.folders)
        return Run(self.spark, self.output, mode, **options).execute(
            self.job, *sources, **self.parameters
        )

    def feed(self, *lines_per_input):
        self.land(*lines_per_input)
        return self.run()

    def rows(self, table, *columns):
        return collect_sorted_tuples(
            Table(self.spark, f"{self.output}/{table}").read(), *columns
        )

    def state_size(self, stream="main", **options):
        return self.spark.read.load(
            f"{self.output}/_checkpoint/{stream}", format="statestore", **options
        ).count()


def views(*seconds, user=1, item=1):
    return [f"{user},{item},1,pv@{second}" for second in seconds]


def test_windows_are_written_once_and_late_views_are_dropped_and_reported(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, traffic.page_views)
    harness.feed(views(1, 2, 6))
    assert harness.rows("page_views") == [(5, 2)]
    assert harness.feed(views(3, 3, 7)).late_rows > 0
    assert harness.state_size("page_views") == 1
    harness.run(Mode.FINISH)
    assert harness.rows("page_views") == [(5, 2), (10, 2)]
    assert harness.state_size("page_views") == 0
    Run(spark, harness.output).execute(
        traffic.late_page_views, TextFiles(str(harness.folders[0]))
    )
    assert harness.rows("late_views") == [(5, 2)]
    harness.land(views(8))
    for mode in (Mode.CATCH_UP, Mode.FINISH):
        with pytest.raises(ValueError, match="has finished"):
            harness.run(mode)


def test_finish_retried_after_crash_raises_on_new_input(spark, tmp_path, monkeypatch):
    harness = StreamingJobHarness(spark, tmp_path, traffic.page_views)
    harness.land(views(1))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="not callable"):
        patch.setattr(Table, "add", None)
        harness.run(Mode.FINISH)
    harness.land(views(7))
    with pytest.raises(ValueError, match="after its end"):
        harness.run(Mode.FINISH)
    assert harness.rows("page_views") == [(5, 1)]


def test_replay_writes_hourly_windows_incrementally_with_bounded_state(
    spark, stored_logs
):
    batch_dirs = {
        Path(urlsplit(file).path).parent
        for file in stream_unique_visitors(spark, stored_logs).inputFiles()
    }
    checkpoint = min(batch_dirs).parents[1] / "_checkpoint" / "visitors"
    batch_ids = [path.name for path in (checkpoint / "commits").glob("[0-9]*")]
    state_sizes = [
        spark.read.load(
            str(checkpoint), "statestore", batchId=batch_id, operatorId=1
        ).count()
        for batch_id in batch_ids
    ]
    total_visitors = sum(
        uv
        for _, uv in collect_sorted_tuples(
            Table(spark, str(min(batch_dirs).parent)).read()
        )
    )
    assert len(batch_dirs) >= 3
    assert 0.2 * total_visitors < max(state_sizes) < 0.45 * total_visitors


def test_replay_of_stored_log_drops_only_late_views(spark, stored_logs):
    total_counts = Counter()
    on_time_counts = Counter()
    max_ts = float("-inf")
    log_df = BEHAVIOR_LOG.read(spark, stored_logs).dropna(subset="ts")
    for _, ts, behavior in collect_sorted_tuples(log_df, "seq", "ts", "behavior"):
        if behavior == "pv":
            window_end = (ts // 5 + 1) * 5
            total_counts[window_end] += 1
            on_time_counts[window_end] += max_ts < window_end
        max_ts = max(max_ts, ts)
    rows = collect_sorted_tuples(stream_page_views_drop_late(spark, stored_logs))
    actual_counts = Counter(dict(rows))
    assert len(rows) == len(+actual_counts)
    assert on_time_counts <= actual_counts < total_counts


def test_non_view_events_close_ranking_window(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, trending.hot_items, top=1)
    harness.feed(views(0, 1, item=7) + views(2, item=8) + ["1,1,1,cart@301"])
    assert harness.rows("rankings") == [(300, 1, 7, 2)]
    assert harness.rows("leaderboards") == [
        ("No1:  item_id=7  views=2",),
        ("time: 2024-01-01 00:05:00",),
    ]


def test_url_leaderboards_are_published_as_their_windows_close(spark, tmp_path):
    def make_log_lines(second, *urls):
        return [
            f"192.0.2.7 - - 01/01/2024:00:00:{second:02} +0000 GET {url}"
            for url in urls
        ]

    harness = StreamingJobHarness(
        spark,
        tmp_path,
        trending.hot_urls,
        top=2,
        windows=SlidingWindows(10 * SECOND, 5 * SECOND),
    )
    harness.feed(make_log_lines(1, "/b", "/c", "/c", "/a") + make_log_lines(6, "/b"))
    assert harness.rows("rankings") == [(5, 1, "/c", 2), (5, 2, "/a", 1)]
    harness.land(make_log_lines(7, "/b"))
    harness.run(Mode.FINISH)
    assert "".join(
        path.read_text() for path in sorted(tmp_path.glob("out/leaderboards/*/part-*"))
    ).splitlines() == [
        *("time: 2024-01-01 00:00:05", "No1:  URL=/c  hits=2", "No2:  URL=/a  hits=1"),
        *("time: 2024-01-01 00:00:10", "No1:  URL=/b  hits=3", "No2:  URL=/c  hits=2"),
        *("time: 2024-01-01 00:00:15", "No1:  URL=/b  hits=2"),
    ]


@pytest.mark.parametrize("overlap", [3, 30])
def test_late_event_is_counted_in_open_windows(spark, tmp_path, overlap):
    windows = SlidingWindows(overlap * 10 * SECOND, 10 * SECOND)
    harness = StreamingJobHarness(
        spark, tmp_path, marketing.ad_clicks_by_province, windows=windows
    )
    harness.feed(["1,1,,c@1", "1,1,east,c@11"])
    assert harness.rows("counts") == [(10, None, 1)]
    harness.feed(["1,1,,c@2", "1,1,east,c@21"])
    assert harness.rows("counts") == [(10, None, 1), (20, None, 2), (20, "east", 1)]


@pytest.mark.parametrize("job", [traffic.unique_visitors, traffic.approx_visitors])
def test_closed_hourly_window_is_written_and_evicted_from_state(spark, tmp_path, job):
    harness = StreamingJobHarness(spark, tmp_path, job)
    harness.feed(views(0, user=1))
    assert harness.rows("visitors") == []
    harness.feed(views(1, user=1) + views(2, user=2) + ["1,1,1,fav@3601"])
    assert [(row[0], row[-1]) for row in harness.rows("visitors")] == [(3600, 2)]
    assert harness.state_size("visitors") == 0


def test_bitmap_counts_are_upserted_while_window_is_open(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, traffic.bitmap_visitors)
    harness.feed(views(0, 0, user=1))
    assert harness.rows("visitors") == [(3600, 1)]
    harness.feed(views(1, user=1) + views(2, user=2))
    assert harness.rows("visitors") == [(3600, 2)]
    harness.feed(views(3601, user=1))
    assert harness.rows("visitors") == [(3600, 2), (7200, 1)]
    assert [
        harness.state_size("visitors", operatorId=operator_id) for operator_id in (0, 1)
    ] == [1, 1]


def test_actions_are_deduplicated_within_state_ttl(spark, tmp_path):
    def make_message(millis):
        return f'{{"userId":1,"itemId":2,"categoryId":3,"behavior":"pv","timestamp":{millis}}}'

    harness = StreamingJobHarness(spark, tmp_path, feeds.dedup_actions, remember=HOUR)
    harness.feed([make_message(0), make_message(0), make_message(1000)])
    harness.feed([" " + make_message(0), make_message(500), make_message(7_200_000)])
    assert harness.rows("actions", "ts") == [
        (second - START_EPOCH_SECOND,) for second in (0, 0.5, 1, 7200)
    ]
    assert harness.state_size("actions") == 1


def test_burst_detection_waits_for_out_of_order_login_attempts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, logins.login_fail_bursts)
    harness.feed(["1,a,fail@10", "1,a,fail@12", "2,a,fail@10", "2,a,fail@12"])
    assert harness.rows("warnings") == []
    harness.feed(["2,a,success@11", "1,a,fail@11", "3,a,success@60"])
    assert harness.rows(
        "warnings", "user_id", "first_fail_ts", "last_fail_ts", "fail_count"
    ) == [(1, 10, 12, 3)]
    assert harness.state_size() == 2


@pytest.mark.parametrize(
    ("job", "parameters", "line", "kinds", "tables"),
    [
        (
            logins.login_fail_bursts,
            {},
            "{},ip,{}",
            ["fail"] * 4 + ["success"],
            ["warnings"],
        ),
        (
            logins.login_fail_no_reset,
            {},
            "{},ip,{}",
            ["fail"] * 4 + ["success"],
            ["warnings"],
        ),
        (
            logins.login_fail_pattern,
            {},
            "{},ip,{}",
            ["fail"] * 4 + ["success"],
            ["warnings"],
        ),
        (
            logins.login_fail_consecutive,
            {},
            "{},ip,{}",
            ["fail"] * 4 + ["success"],
            ["warnings"],
        ),
        (
            orders.order_timeouts,
            {"any_order": True},
            "{},{},",
            ["create"] * 20 + ["pay"],
            ["paid", "timeouts"],
        ),
    ],
)
def test_streaming_rule_matches_batch_result_across_micro_batches(
    spark, tmp_path, job, parameters, line, kinds, tables
):
    rng = random.Random(12)
    harness = StreamingJobHarness(
        spark, tmp_path, job, disorder=3 * SECOND, **parameters
    )
    for start in range(0, 100, 25):
        seconds = sorted(rng.choices(range(start, start + 25), k=50))
        harness.land(
            [
                f"{line.format(rng.randrange(3), rng.choice(kinds))}@{ts - rng.randrange(3)}"
                for ts in seconds
            ]
        )
    streamed_df = harness.run(Mode.FINISH, batch_limit=1).result(*tables)
    batch_run = Run(spark, str(tmp_path / "batch")).execute(
        job, TextFiles(str(harness.folders[0])), **parameters
    )
    assert (
        collect_sorted_tuples(streamed_df.drop("seq"))
        == collect_sorted_tuples(batch_run.result(*tables).drop("seq"))
        != []
    )


def test_click_cap_counts_across_restarts_and_evicts_closed_days(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        marketing.ad_fraud_filter,
        cap=2,
        windows=SlidingWindows(HOUR, HOUR),
    )
    user = 2**63 - 1
    harness.feed([f"{user},1,p,c@30", f"{user - 1},1,p,c@30"])
    harness.feed([f"{user},1,p,c@{second}" for second in (20, 10, 5, 86_401)])
    assert harness.rows("blacklist", "user_id", "flagged_ts") == [(user, 10)]
    assert harness.rows("passed", "ts") == [(20,), (30,), (30,), (86_401,)]
    assert harness.rows("counts") == [(3600, "p", 3)]
    assert harness.state_size("cap") == 1


@pytest.mark.parametrize("cap", [2, 1200])
def test_click_cap_uses_streaming_aggregation_and_drops_only_clicks_of_closed_days(
    spark, tmp_path, cap
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        marketing.ad_fraud_filter,
        cap=cap,
        windows=SlidingWindows(HOUR, HOUR),
    )
    harness.feed(["1,1,p,c@5", "1,1,p,c@90000"])
    assert (
        harness.feed(
            ["1,1,p,c@6", *(f"1,1,p,c@{89_999 - offset}" for offset in range(cap + 5))]
        ).late_rows
        == 1
    )
    assert harness.rows("passed", "ts") == [
        (5,),
        *((second,) for second in range(90_001 - cap, 90_001)),
    ]
    assert harness.rows("blacklist", "flagged_ts") == [(90_000 - cap,)]
    operators_df = spark.read.load(
        f"{harness.output}/_checkpoint/cap", format="state-metadata"
    )
    assert collect_sorted_tuples(operators_df, "operatorName") == [("stateStoreSave",)]


def test_streamed_clicks_with_null_user_or_ad_id_are_not_capped(spark, tmp_path):
    parquet_path = str(tmp_path / "typed")
    click_keys = [(None, 1), (1, None), (1, 1)] * 3
    create_events_df(
        spark, AD_CLICK, [(*key, "p", "c", 5) for key in click_keys]
    ).write.parquet(parquet_path)
    run = Run(spark, str(tmp_path / "out"), Mode.CATCH_UP)
    run.execute(marketing.ad_fraud_filter, ParquetFiles(parquet_path), cap=1)
    assert collect_sorted_tuples(run.result("passed"), "seq") == [
        (seq,) for seq in (0, 1, 2, 3, 4, 6, 7)
    ]
    assert collect_sorted_tuples(run.result("blacklist"), "user_id", "ad_id") == [
        (1, 1)
    ]


def test_single_click_or_payment_updates_one_state_entry(spark, tmp_path_factory):
    cases = (marketing.ad_fraud_filter, "cap", "{},1,p,c@5"), (
        orders.track_order_status,
        "main",
        "{},pay,t@5",
    )
    for job, stream, template in cases:
        harness = StreamingJobHarness(spark, tmp_path_factory.mktemp("live"), job)
        harness.feed([template.format(key) for key in range(60)])
        batch_count = len(
            list(Path(harness.output).glob(f"_checkpoint/{stream}/commits/[0-9]*"))
        )
        harness.feed([template.format(7)])
        assert harness.state_size(stream) == 60
        assert (
            harness.state_size(
                stream, readChangeFeed=True, changeStartBatchId=batch_count
            )
            == 1
        )


def test_reported_orders_are_evicted_after_state_ttl(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, orders.track_order_status, remember=HOUR
    )
    harness.feed(["1,create,@0", "2,create,@0", "2,pay,t@5", "9,modify,@2000"])
    harness.feed(["1,pay,t@60", "3,create,@9000"])
    assert harness.rows("statuses", "order_id", "status") == [(1, "paid"), (2, "paid")]
    assert harness.state_size() == 1


def test_any_event_advances_watermark_and_delayed_payment_revises_timeout_immediately(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, orders.track_order_status)
    harness.feed(["1,create,@0", "2,create,@2000"])
    assert harness.rows("statuses", "order_id", "status") == [(1, "timeout")]
    harness.feed(["1,pay,t@60", "3,create,@5"])
    assert harness.rows("statuses", "order_id", "status") == [
        (1, "paid"),
        (3, "timeout"),
    ]
    harness.feed(["9,modify,@9000"])
    assert harness.rows("statuses", "order_id", "status") == [
        (1, "paid"),
        (2, "timeout"),
        (3, "timeout"),
    ]


def test_timeout_fires_without_further_order_events_and_late_payment_revises_it(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, orders.track_order_status)
    harness.feed(["1,create,@0", "2,create,@0", "2,pay,t@5", "3,create,@10"])
    assert harness.rows("statuses", "order_id", "status") == [(2, "paid")]
    harness.feed(["4,create,@905"])
    assert harness.rows("statuses", "order_id", "status") == [
        (1, "timeout"),
        (2, "paid"),
    ]
    harness.land(["1,pay,t@900000", "3,pay,t@11"])
    harness.run(Mode.FINISH)
    assert harness.rows("statuses", "order_id", "status") == [
        (1, "paid_late"),
        (2, "paid"),
        (3, "paid"),
        (4, "timeout"),
    ]
    assert harness.rows("exceptions", "order_id", "status") == [
        (1, "paid_late"),
        (1, "timeout"),
        (4, "timeout"),
    ]


def test_shared_timers_emit_same_statuses_as_per_order_timers(spark, tmp_path_factory):
    rng = random.Random(5)
    job = orders.track_order_status
    shared, per_order = (
        StreamingJobHarness(spark, tmp_path_factory.mktemp("live"), job, remember=ttl)
        for ttl in (None, 99 * HOUR)
    )

    def read_status_history(harness):
        return collect_sorted_tuples(
            spark.read.parquet(f"{harness.output}/statuses/[0-9]*")
        )

    for num_time_steps in (6, 12, 18):
        event_types = rng.choices(["create", "pay"], [2, 1], k=200)
        lines = [
            f"{2**63 - 1 - rng.randrange(200)},{event_type},t@{300 * rng.randrange(num_time_steps)}"
            for event_type in event_types
        ]
        assert [harness.feed(lines).late_rows for harness in (shared, per_order)] == [
            0,
            0,
        ]
        assert read_status_history(shared) == read_status_history(per_order) != []
        assert 0 < shared.state_size("deadlines") <= 2 * BUCKETS_PER_PARTITION


def test_verdicts_are_emitted_only_after_deadline(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, orders.order_verdicts)
    harness.feed(
        ["1,create,@0", "1,pay,t@5", "2,create,@0", "3,pay,t@0", "3,create,@0"]
    )
    assert harness.rows("verdicts") == []
    harness.feed(["4,create,@901"])
    assert harness.rows("verdicts") == [(1, "paid", 900), (2, "timeout", 900)]
    harness.land(["2,pay,t@950", "1,create,@960", "4,pay,t@3"])
    assert harness.run(Mode.FINISH).late_rows == 1
    assert harness.rows("verdicts") == [
        (1, "paid", 900),
        (2, "timeout", 900),
        (4, "timeout", 1801),
    ]


def test_dropping_late_event_keeps_on_time_event_of_same_order(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, orders.order_verdicts)
    harness.feed(["1,create,@0", "9,modify,@100"])
    harness.land(["1,pay,t@5", "1,pay,t@200", "2,create,@5", "2,create,@200"])
    late_rows = harness.run(Mode.FINISH).late_rows
    assert harness.rows("verdicts") == [(1, "paid", 900), (2, "timeout", 1100)]
    assert late_rows == 2


def test_verdicts_share_timers_and_keep_only_pending_orders_in_state(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, orders.order_verdicts)
    order_ids = range(2**63 - 400, 2**63)
    harness.feed(
        [f"{order_id},create,@{order_id % 2 * 100}" for order_id in order_ids]
        + [f"{order_ids[-2]},pay,t@5"]
    )
    assert harness.state_size("deadlines") <= 2 * BUCKETS_PER_PARTITION
    harness.feed([f"{order_ids[0]},create,@200", "9,modify,@950"])
    expected = [
        (
            order_id,
            "paid" if order_id == order_ids[-2] else "timeout",
            900 + order_id % 2 * 100,
        )
        for order_id in order_ids
    ]
    assert harness.rows("verdicts") == expected[::2]
    harness.run(Mode.FINISH)
    assert harness.rows("verdicts") == expected
    assert harness.state_size("deadlines") == 0


def test_verdict_is_emitted_exactly_once_after_crash_before_write(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, tmp_path, orders.order_verdicts)
    original_add = Table.add
    harness.land(["1,create,@0", "2,create,@0", "2,pay,t@900"])

    def fail_on_verdicts_write(table, rows, tag=None):
        if table.path.endswith("verdicts"):
            raise OSError("staged crash")
        return original_add(table, rows, tag)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="staged crash"):
        patch.setattr(Table, "add", fail_on_verdicts_write)
        harness.run(Mode.FINISH)
    harness.run(Mode.FINISH)
    assert harness.rows("verdicts") == [(1, "timeout", 900), (2, "paid", 900)]


def test_stream_join_matches_in_either_arrival_order_and_evicts_state(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, orders.tx_match, inputs=2, at_once=True
    )
    harness.feed(["1,pay,a@10"], ["b,card@11"])
    harness.feed(["2,pay,b@12", "3,pay,c@1020"], ["a,card@13", "d,card@1020"])
    assert harness.rows("matched", "tx_id", "pay_ts", "receipt_ts") == [
        ("a", 10, 13),
        ("b", 12, 11),
    ]
    assert [
        harness.state_size("matched", joinSide=side) for side in ("left", "right")
    ] == [1, 1]


def test_one_to_one_reconciliation_matches_batch_result_across_restarts(
    spark, tmp_path
):
    rng = random.Random(3)
    tables = ("matched", "unmatched_pays", "unmatched_receipts")
    harness = StreamingJobHarness(
        spark, tmp_path, orders.tx_reconcile_one_to_one, inputs=2
    )
    for start, payment_count, receipt_count in (
        (0, 60, 45),
        (33, 45, 60),
        (66, 50, 50),
    ):
        input_specs = (
            ("{},pay,{}@{}", payment_count),
            ("{1},channel{0}@{2}", receipt_count),
        )
        harness.feed(
            *(
                [
                    template.format(index, rng.choice("aab"), start + rng.randrange(33))
                    for index in range(count)
                ]
                for template, count in input_specs
            )
        )
    stream_run = harness.run(Mode.FINISH)
    batch_run = Run(spark, str(tmp_path / "batch")).execute(
        harness.job, *(TextFiles(str(folder)) for folder in harness.folders)
    )
    for table in tables:
        actual, expected = (
            collect_sorted_tuples(run.result(table).drop("pay_seq", "receipt_seq"))
            for run in (stream_run, batch_run)
        )
        assert actual == expected != []


def test_skewed_payment_key_is_spread_across_state_partitions_and_evicted(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, orders.tx_match, inputs=2)
    harness.feed(["1,pay,a@10"] * 500, ["a,card@5"])
    state_df = spark.read.load(
        f"{harness.output}/_checkpoint/main", format="statestore"
    )
    assert [
        400 < row_count < 600
        for _, row_count in collect_sorted_tuples(
            state_df.groupBy("partition_id").count()
        )
    ] == [True, True]
    harness.feed(["2,pay,b@100"], ["a,card@15", "c,card@100"])
    assert harness.rows("matched", "receipt_ts") == [(5,)] * 500 + [(15,)] * 500
    assert harness.state_size() == 4


@pytest.mark.parametrize("state_store", [{}, CLUSTER_STREAM_SETTINGS])
def test_crash_between_output_writes_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, state_store
):
    harness = StreamingJobHarness(spark, tmp_path, orders.tx_reconcile, inputs=2)
    harness.land(["1,pay,a@10", "2,pay,b@10"], ["a,card@12", "c,card@12"])
    original_add = Table.add

    def fail_on_unmatched_payments_write(table, rows, tag=None):
        if table.path.endswith("unmatched_pays"):
            raise OSError("staged crash")
        return original_add(table, rows, tag)

    with settings(spark, state_store):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="staged crash"
        ):
            patch.setattr(Table, "add", fail_on_unmatched_payments_write)
            harness.run(Mode.FINISH)
        assert harness.rows("matched", "tx_id") == [("a",)]
        result_df = harness.run(Mode.FINISH).result(
            "matched", "unmatched_pays", "unmatched_receipts"
        )
    assert collect_sorted_tuples(result_df, "tx_id", "status") == [
        ("a", "matched"),
        ("b", "unmatched_pay"),
        ("c", "unmatched_receipt"),
    ]


def test_stream_fails_on_malformed_line_and_resumes_with_quarantine(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, feeds.ingest, feed="behavior")
    harness.land([*views(1), "1,2"])
    with pytest.raises(Exception, match="malformed behavior line at .*001.log"):
        harness.run()
    harness.run(on_malformed=OnMalformed.QUARANTINE)
    assert harness.rows("events", "ts") == [(1,)]
    assert harness.rows("quarantine_behavior", "reason", "raw") == [
        ("bad_shape", "1,2")
    ]


def test_future_dated_line_is_quarantined_and_does_not_advance_watermark(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, traffic.page_views)
    harness.land(views(1, 6, 70 * 365 * 86_400))
    harness.run(on_malformed=OnMalformed.QUARANTINE, most_ahead=HOUR)
    assert harness.rows("page_views") == [(5, 1)]
    assert harness.rows("quarantine_behavior", "reason") == [("in_future",)]


@pytest.mark.parametrize("on_malformed", list(OnMalformed))
def test_future_dated_parquet_event_is_treated_as_malformed(
    spark, tmp_path, on_malformed
):
    harness = StreamingJobHarness(spark, tmp_path, traffic.page_views)
    parquet_path = str(tmp_path / "typed")
    harness.land(views(1, 6, 70 * 365 * 86_400))
    BEHAVIOR.decode(TextFiles(str(harness.folders[0])).read(spark)).write.parquet(
        parquet_path
    )
    run = Run(spark, harness.output, Mode.CATCH_UP, on_malformed, most_ahead=HOUR)
    if on_malformed == OnMalformed.STOP:
        with pytest.raises(StreamingQueryException, match="in_future"):
            run.execute(traffic.page_views, ParquetFiles(parquet_path))
        return
    run.execute(traffic.page_views, ParquetFiles(parquet_path))
    assert harness.rows("page_views") == [(5, 1)]
    if on_malformed == OnMalformed.QUARANTINE:
        assert harness.rows("quarantine_behavior", "reason") == [("in_future",)]


def test_follow_mode_processes_captured_lines_until_stopped(spark, tmp_path):
    capture = StreamingJobHarness(spark, tmp_path, feeds.capture, feed="behavior")
    capture.feed(views(1))
    follow_run = Run(spark, str(tmp_path / "counts"), Mode.FOLLOW, interval=SECOND / 5)
    counts_table = Table(spark, str(tmp_path / "counts" / "page_views"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            follow_run.execute,
            traffic.page_views,
            ParquetFiles(f"{capture.output}/lines"),
        )
        try:
            capture.feed(views(2, 6))
            deadline = time.monotonic() + 60
            while time.monotonic() < deadline and not future.done():
                if counts_table.exists() and counts_table.read().count():
                    break
                time.sleep(0.2)
        finally:
            follow_run.stop()
        future.result()
    assert collect_sorted_tuples(counts_table.read()) == [(5, 2)]
