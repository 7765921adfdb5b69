"""End-to-end tests for batch jobs, including reruns and recovery from partial failures. All log lines are synthetic."""

from datetime import date

import pytest

from shoptrail.jobs import feeds, marketing, orders, trending, upkeep
from shoptrail.jobs.run import Mode, OnMalformed, Run
from shoptrail.sinks.tables import Table
from shoptrail.sources.formats import BEHAVIOR, ORDER
from shoptrail.sources.readers import ParquetFiles, TextFiles
from tests.rows import START_EPOCH_SECOND, create_events_df, collect_sorted_tuples

SECONDS_PER_DAY = 86_400


@pytest.fixture
def execute(spark, tmp_path):
    """Return a function that executes each job in a new ``Run``, sharing one output directory per test."""

    def run_job(job, *sources, **parameters):
        run = Run(spark, str(tmp_path / "out"), on_malformed=OnMalformed.QUARANTINE)
        return run.execute(job, *sources, **parameters)

    return run_job


@pytest.fixture
def log_file(tmp_path_factory):
    def write_text_log(*lines):
        path = tmp_path_factory.mktemp("logs") / "events.log"
        path.write_text("\n".join(lines))
        return TextFiles(str(path))

    return write_text_log


@pytest.fixture
def typed_log(spark, tmp_path_factory):
    def write_parquet_log(event_type, rows):
        path = str(tmp_path_factory.mktemp("logs") / "events")
        create_events_df(spark, event_type, rows).coalesce(1).write.parquet(path)
        return ParquetFiles(path)

    return write_parquet_log


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_rerun_is_idempotent_and_preserves_existing_files(execute, log_file, tmp_path):
    source = log_file(
        f"1,2,3,pv,{START_EPOCH_SECOND}",
        f"1,2,3,pv,{START_EPOCH_SECOND}",
        "user_id,item_id,category_id,behavior,time",
    )
    execute(feeds.ingest, source, feed="behavior")
    initial_mtimes = get_parquet_mtimes(tmp_path)
    run = execute(feeds.ingest, source, feed="behavior")
    assert (
        collect_sorted_tuples(run.result("events").drop("seq"))
        == [(1, 2, 3, "pv", 0)] * 2
    )
    assert collect_sorted_tuples(run.result("quarantine_behavior"), "reason") == [
        ("bad_value",)
    ]
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_failed_rerun_preserves_last_successful_result(spark, execute, log_file):
    successful_run = execute(
        feeds.ingest, log_file(f"1,2,3,pv,{START_EPOCH_SECOND}"), feed="behavior"
    )
    with pytest.raises(Exception, match="malformed"):
        Run(spark, successful_run.output).execute(
            feeds.ingest,
            log_file(f"9,9,9,pv,{START_EPOCH_SECOND}", "cut"),
            feed="behavior",
        )
    assert collect_sorted_tuples(successful_run.result("events"), "user_id") == [(1,)]


def test_orders_are_routed_by_status(execute, log_file):
    source = log_file(
        f"1,create,,{START_EPOCH_SECOND}",
        f"1,pay,t,{START_EPOCH_SECOND + 20}",
        f"2,create,,{START_EPOCH_SECOND}",
    )
    run = execute(orders.order_pay_status, source)
    assert [
        collect_sorted_tuples(run.result(table), "order_id")
        for table in ("paid", "exceptions")
    ] == [[(1,)], [(2,)]]


def test_fraud_filter_writes_blacklist_and_counts(execute, log_file):
    run = execute(
        marketing.ad_fraud_filter,
        log_file(*(f"1,2,p,c,{START_EPOCH_SECOND + n}" for n in (3, 2, 1, 0))),
        cap=2,
    )
    assert collect_sorted_tuples(
        run.result("blacklist"), "user_id", "ad_id", "flagged_ts"
    ) == [(1, 2, 2)]
    assert collect_sorted_tuples(run.result("counts"), "cnt") == [(2,)] * 720


def test_publish_quarantines_unserializable_rows(execute, typed_log):
    run = execute(
        feeds.publish,
        typed_log(
            BEHAVIOR, [(1, 2, 3, "", 0.9), (1, 2, 3, "a,b", 0), (1, None, 3, "pv", 0)]
        ),
    )
    assert collect_sorted_tuples(run.result("messages")) == [
        (0, None, f"1,2,3,,{START_EPOCH_SECOND}")
    ]
    assert collect_sorted_tuples(run.result("set_aside"), "seq") == [(1,), (2,)]


def test_backfill_overwrites_only_affected_windows(execute, typed_log):
    two_day_source = typed_log(
        BEHAVIOR,
        [(1, 1, 1, "pv", 0), (1, 2, 1, "pv", 0), (1, 3, 1, "pv", SECONDS_PER_DAY)],
    )
    execute(trending.backfill_hot_items, two_day_source)
    run = execute(
        trending.backfill_hot_items, typed_log(BEHAVIOR, [(1, 4, 1, "pv", 0)])
    )
    assert (
        collect_sorted_tuples(run.result("rankings"), "item_id", "rnk")
        == [(3, 1)] * 12 + [(4, 1)] * 12
    )


def test_merge_deduplicates_new_events_and_writes_only_affected_partitions(
    execute, log_file, typed_log, tmp_path
):
    history = typed_log(
        BEHAVIOR, [(1, 2, 3, None, 0), (1, 2, 3, None, 0), (1, 2, 3, "pv", None)]
    )
    incoming = log_file(
        f"1,2,3,,{START_EPOCH_SECOND}",
        f"1,2,3,pv,{START_EPOCH_SECOND + SECONDS_PER_DAY}",
        f"01,2,3, pv,{START_EPOCH_SECOND + SECONDS_PER_DAY}",
        "cut",
    )
    run = execute(upkeep.merge_behavior, incoming, history=history)
    expected_report = [
        (None, 1, 0, 1),
        (date(2024, 1, 1), 2, 0, 2),
        (date(2024, 1, 2), 0, 1, 1),
    ]
    assert collect_sorted_tuples(run.result("merge_report")) == expected_report
    assert collect_sorted_tuples(run.result("history"), "seq", "ts") == [
        (0, 0),
        (1, 0),
        (2, None),
        (3, SECONDS_PER_DAY),
    ]
    assert collect_sorted_tuples(run.result("quarantine_behavior"), "raw") == [("cut",)]
    merged_mtimes = get_parquet_mtimes(tmp_path / "out" / "history")
    assert {path.parent.name for path in merged_mtimes if "more" in path.parts[-3]} == {
        "day=2024-01-02"
    }

    run = execute(upkeep.merge_behavior, incoming, history=history)
    assert collect_sorted_tuples(run.result("merge_report"), "rows_added") == [(0,)] * 3
    assert get_parquet_mtimes(tmp_path / "out" / "history") == merged_mtimes


def test_late_payment_updates_timeout_status_idempotently(execute, log_file, typed_log):
    history = typed_log(ORDER, [(1, "create", None, 0), (2, "create", None, 0)])
    incoming = log_file(
        f"1,pay,t,{START_EPOCH_SECOND + 1000}",
        f"2,create,,{START_EPOCH_SECOND + 5}",
        f"3,pay,u,{START_EPOCH_SECOND}",
    )
    expected = [
        (1, "paid_late", "timeout"),
        (2, "timeout", "timeout"),
        (3, "pay_without_create", None),
    ]
    for _ in range(2):
        run = execute(upkeep.merge_order_status, incoming, history=history)
        assert (
            collect_sorted_tuples(
                run.result("statuses"), "order_id", "status", "previous_status"
            )
            == expected
        )


def test_hourly_traffic_upsert_recovers_from_crash_and_ignores_replayed_batch(
    execute, typed_log, monkeypatch
):
    monday_batch = typed_log(
        BEHAVIOR,
        [(1, 1, 1, "pv", second) for second in (0, 3600, 1)] + [(None, 1, 1, "buy", 2)],
    )
    late_batch = typed_log(BEHAVIOR, [(1, 1, 1, "rebuy", 3), (2, 1, 1, "pv", 4)])
    original_add = Table.add

    def add_with_injected_failure(table, rows, tag=None):
        if table.path.endswith("hourly") and tag == "monday-2":
            raise OSError("staged crash")
        return original_add(table, rows, tag)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged crash"):
        patch.setattr(Table, "add", add_with_injected_failure)
        execute(upkeep.upsert_hourly_traffic, monday_batch, name="monday", increments=2)
    execute(upkeep.upsert_hourly_traffic, monday_batch, name="monday", increments=2)
    execute(upkeep.upsert_hourly_traffic, late_batch, name="late")
    run = execute(
        upkeep.upsert_hourly_traffic, monday_batch, name="monday", increments=3
    )
    assert collect_sorted_tuples(run.result("hourly")) == [
        (3600, 3, 2, 2, 1),
        (7200, 1, 1, 0, 0),
    ]


def test_job_rejects_unsupported_mode(spark, log_file, tmp_path):
    with pytest.raises(ValueError, match="only as a batch"):
        Run(spark, str(tmp_path), Mode.CATCH_UP).execute(
            upkeep.merge_behavior, log_file()
        )


def test_incremental_text_load_recomputes_only_affected_hours(execute, log_file):
    source = log_file(
        *(f"{i % 4},2,3,pv,{START_EPOCH_SECOND + 600 * i}" for i in range(18))
    )
    run = execute(upkeep.upsert_hourly_traffic, source, name="night", increments=3)
    assert collect_sorted_tuples(run.result("hourly"), "window_end", "pv", "uv") == [
        (3600 * hour, 6, 4) for hour in (1, 2, 3)
    ]
    assert collect_sorted_tuples(run.table("hourly").last_writes(1), "window_end") == [
        (10_800,)
    ]
