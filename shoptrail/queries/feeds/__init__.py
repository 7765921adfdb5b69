"""Queries that ingest, parse, validate, merge and republish the raw feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.timestamps import MILLISECOND
from shoptrail.jobs import feeds as jobs
from shoptrail.jobs.logins import LOGIN_WATERMARK_DELAY
from shoptrail.jobs.orders import RECEIPT_WATERMARK_DELAY
from shoptrail.jobs.replay import by_arrival, replay, run_batch
from shoptrail.jobs.run import OnMalformed
from shoptrail.jobs.upkeep import merge_behavior
from shoptrail.plans import quality
from shoptrail.sources.formats import (
    ACCESS,
    ACTION,
    AD_CLICK,
    BEHAVIOR,
    LOGIN,
    ORDER,
    RECEIPT,
    LineFormat,
)
from shoptrail.sources.shop_logs import (
    ACCESS_LINES,
    ACTION_MESSAGES,
    AD_CLICK_LOG,
    BEHAVIOR_LOG,
    FEED_LINES,
    LOGIN_LOG,
    ORDER_LOG,
    RECEIPT_LOG,
    StoredLog,
)


def ingest_behavior_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw behavior feed into a typed table, quarantining malformed lines."""
    return _run_ingest(spark, folder, FEED_LINES, BEHAVIOR)


def ingest_login_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw login feed into a typed table, quarantining malformed lines."""
    return _run_ingest(spark, folder, FEED_LINES, LOGIN)


def ingest_ad_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw ad click feed into a typed table, quarantining malformed lines."""
    return _run_ingest(spark, folder, FEED_LINES, AD_CLICK)


def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw order feed into a typed table, quarantining malformed lines."""
    return _run_ingest(spark, folder, FEED_LINES, ORDER)


def ingest_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw receipt feed into a typed table, quarantining malformed lines."""
    return _run_ingest(spark, folder, FEED_LINES, RECEIPT)


def ingest_action_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the app's JSON messages into a typed table, quarantining malformed messages."""
    return _run_ingest(spark, folder, ACTION_MESSAGES, ACTION)


def ingest_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the web access log into a typed table, quarantining malformed lines."""
    return _run_ingest(spark, folder, ACCESS_LINES, ACCESS)


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines from all feeds that would fail a job, with the rejection reason."""
    sources = (
        log.source(folder) for log in (FEED_LINES, ACTION_MESSAGES, ACCESS_LINES)
    )
    return run_batch(spark, jobs.validate_feeds, *sources).result("quarantine")


def live_feed_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Capture raw lines and messages for downstream jobs, replaying the stored feeds to simulate live topics."""
    replay_capture = partial(replay, spark, jobs.capture, order=by_arrival)
    lines_run = replay_capture((FEED_LINES.source(folder), None))
    messages_run = replay_capture(
        (ACTION_MESSAGES.source(folder), None), feed=ACTION.name
    )
    return lines_run.result("lines").unionByName(messages_run.result("lines"))


def stream_action_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream of app messages, returning one row per action."""
    return replay(
        spark, jobs.dedup_actions, (ACTION_MESSAGES.source(folder), ACTION)
    ).result("actions")


def publish_behavior_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize the behavior history as CSV messages for replay into the streaming jobs."""
    return (
        run_batch(spark, jobs.publish, BEHAVIOR_LOG.source(folder))
        .result("messages")
        .drop("key")
    )


def publish_action_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize the behavior history as the JSON messages consumed by the purchase ranking job."""
    return (
        run_batch(spark, jobs.publish, BEHAVIOR_LOG.source(folder), as_json=True)
        .result("messages")
        .drop("key")
    )


def behavior_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw behavior feed into a copy of the history and return daily row counts before and after."""
    raw_source = FEED_LINES.source(folder)
    history_source = BEHAVIOR_LOG.source(folder)
    run = run_batch(
        spark,
        merge_behavior,
        raw_source,
        history=history_source,
        on_malformed=OnMalformed.QUARANTINE,
    )
    return run.result("merge_report")


def lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each log's daily event lateness with the watermark delay of its streaming jobs."""
    logs = _read_typed_logs(spark, folder)
    watermark_delays = dict.fromkeys(logs, MILLISECOND) | {
        LOGIN_LOG.name: LOGIN_WATERMARK_DELAY,
        RECEIPT_LOG.name: RECEIPT_WATERMARK_DELAY,
    }
    return quality.summarize_lateness(logs, watermark_delays)


def disorder_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each log's events that would be late under several watermark delays."""
    return quality.compare_watermark_delays(_read_typed_logs(spark, folder))


def resend_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate rows that inflate event counts, per log and day."""
    return quality.summarize_duplicates(_read_typed_logs(spark, folder))


def _read_typed_logs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    logs = (BEHAVIOR_LOG, LOGIN_LOG, AD_CLICK_LOG, ORDER_LOG, RECEIPT_LOG)
    return {log.name: log.read(spark, folder) for log in logs}


def _run_ingest(
    spark: SparkSession, folder: str, log: StoredLog, line_format: LineFormat
) -> DataFrame:
    run = run_batch(
        spark,
        jobs.ingest,
        log.source(folder),
        feed=line_format.name,
        on_malformed=OnMalformed.QUARANTINE,
    )
    return run.result("events")
