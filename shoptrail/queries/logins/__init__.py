"""Queries for failed logins and login attack detection."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import logins as jobs
from shoptrail.jobs.replay import replay, run_batch
from shoptrail.plans import risk
from shoptrail.plans.logins import compare_rules
from shoptrail.sources.formats import LOGIN
from shoptrail.sources.shop_logs import (
    AD_CLICK_LOG,
    BEHAVIOR_LOG,
    FEED_LINES,
    LOGIN_LOG,
)


def login_fail_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flag bursts in the raw login feed: two or more failures still pending when a two-second timer fires."""
    return run_batch(spark, jobs.login_fail_bursts, FEED_LINES.source(folder)).result(
        "warnings"
    )


def login_fail_no_reset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first failure of each burst in the raw login feed, without resetting on a successful login."""
    return run_batch(spark, jobs.login_fail_no_reset, FEED_LINES.source(folder)).result(
        "warnings"
    )


def login_fail_consecutive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each failure in the raw login feed that immediately follows another failure."""
    return run_batch(
        spark, jobs.login_fail_consecutive, FEED_LINES.source(folder)
    ).result("warnings")


def login_fail_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each pair of consecutive failures less than two seconds apart in the raw login feed."""
    return run_batch(spark, jobs.login_fail_pattern, FEED_LINES.source(folder)).result(
        "warnings"
    )


def stream_login_fail_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of failed logins, replaying the login history as an out-of-order stream."""
    return (
        replay(spark, jobs.login_fail_bursts, (LOGIN_LOG.source(folder), LOGIN))
        .result("warnings")
        .drop("message")
    )


def stream_login_fail_no_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first failure of each burst in the streamed login history, without resetting on a successful login."""
    return replay(
        spark, jobs.login_fail_no_reset, (LOGIN_LOG.source(folder), LOGIN)
    ).result("warnings")


def stream_login_fail_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Detect consecutive failures less than two seconds apart, streaming the login history out of order."""
    return (
        replay(spark, jobs.login_fail_pattern, (LOGIN_LOG.source(folder), LOGIN))
        .result("warnings")
        .drop("message")
    )


def stream_login_fail_consecutive(spark: SparkSession, folder: str) -> DataFrame:
    """Detect consecutive failures regardless of the time gap, streaming the login history out of order."""
    run = replay(spark, jobs.login_fail_consecutive, (LOGIN_LOG.source(folder), LOGIN))
    return run.result("warnings").drop("message")


def login_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each user's warnings across the four failed-login rules."""
    return compare_rules(LOGIN_LOG.read(spark, folder))


def login_ip_spraying(spark: SparkSession, folder: str) -> DataFrame:
    """Find IP addresses with failed logins on ten or more accounts within an hour."""
    return risk.detect_ip_spraying(LOGIN_LOG.read(spark, folder))


def account_takeovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful logins from a new IP address right after repeated failures, with the subsequent purchases."""
    return risk.detect_account_takeovers(
        LOGIN_LOG.read(spark, folder), BEHAVIOR_LOG.read(spark, folder)
    )


def user_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return users flagged by the failed-login pattern or the ad blacklist, with their shopping activity."""
    return risk.build_risk_profiles(
        *(log.read(spark, folder) for log in (LOGIN_LOG, AD_CLICK_LOG, BEHAVIOR_LOG))
    )


def login_attack_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into connected components linked by failed logins from shared IP addresses."""
    return risk.detect_attack_rings(LOGIN_LOG.read(spark, folder))


def blacklist_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts within four shared-IP hops of a user on the ad blacklist."""
    return risk.find_blacklist_neighbours(
        AD_CLICK_LOG.read(spark, folder), LOGIN_LOG.read(spark, folder)
    )
