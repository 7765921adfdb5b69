"""Four rules for detecting repeated login failures. Each user's attempts are ordered by ``(ts, seq)``.

============  ==================================================================================
consecutive   Two consecutive attempts fail, regardless of the time between them.
pattern       Like consecutive, but the failures are less than ``within`` apart.
burst         Failures are grouped by check time: ``within`` after the user's earliest failure in
              the preceding ``within``. A later non-failure up to the check time clears a failure.
no reset      Like burst, but any attempt can set the check time and failures are never cleared.
============  ==================================================================================
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_failure, all_not_null
from shoptrail.functions.timestamps import (
    SECOND,
    to_micros,
    micros_between,
    shift_timestamp,
)
from shoptrail.operators.timeline import Timeline, cumulative_min, nearest_non_null

FAILURE_WINDOW = 2 * SECOND
MIN_BURST_FAILURES = 2


def filter_valid_attempts(logins: DataFrame) -> DataFrame:
    """Keep login attempts with a non-null user and timestamp."""
    return logins.filter(all_not_null("user_id", "ts"))


def consecutive_failures(
    logins: DataFrame, within: timedelta | None = None
) -> DataFrame:
    """Return a warning per failure that directly follows another. If set, ``within`` is the exclusive maximum gap."""
    timeline = Timeline.of(filter_valid_attempts(logins), ["user_id"]).preceding(
        previous=nearest_non_null(_build_outcome_struct())
    )
    repeated = timeline.rows.filter(is_failure() & F.col("previous.failed"))
    if within is not None:
        repeated = repeated.filter(
            micros_between("previous.ts", "ts") < to_micros(within)
        )
    return repeated.select(
        *build_failure_pair_columns(F.col("previous.ts"), F.col("ts"))
    )


def build_failure_pair_columns(first_ts: Column, last_ts: Column) -> list[Column]:
    """Return the output columns of a warning about two consecutive failures."""
    message = F.lit("two failed logins in a row").alias("message")
    return [
        F.col("seq"),
        F.col("user_id"),
        first_ts.alias("first_fail_ts"),
        last_ts.alias("last_fail_ts"),
        message,
    ]


def failure_bursts(
    logins: DataFrame,
    within: timedelta = FAILURE_WINDOW,
    min_fails: int = MIN_BURST_FAILURES,
) -> DataFrame:
    """Return a warning for each user and check time with at least ``min_fails`` uncleared failures."""
    return (
        _evaluate_failures(logins, within)
        .filter(all_not_null("burst_check"))
        .groupBy("user_id", "burst_check")
        .agg(
            F.min("ts").alias("first_fail_ts"),
            F.max("ts").alias("last_fail_ts"),
            F.count("*").alias("fail_count"),
        )
        .filter(F.col("fail_count") >= min_fails)
        .withColumn(
            "message",
            F.format_string(
                f"%s failed logins within {within.total_seconds():g} s", "fail_count"
            ),
        )
        .drop("burst_check")
    )


def bursts_without_reset(
    logins: DataFrame,
    within: timedelta = FAILURE_WINDOW,
    min_fails: int = MIN_BURST_FAILURES,
) -> DataFrame:
    """Return the first failure for each user and check time with at least ``min_fails`` failures, cleared or not."""
    return (
        _evaluate_failures(logins, within)
        .groupBy("user_id", "no_reset_check")
        .agg(
            F.min(F.struct("ts", "seq", "ip", "event_type")).alias("first"),
            F.count("*").alias("fails"),
        )
        .filter(F.col("fails") >= min_fails)
        .select("user_id", "first.ip", "first.event_type", "first.ts")
    )


def compare_rules(
    logins: DataFrame,
    within: timedelta = FAILURE_WINDOW,
    min_fails: int = MIN_BURST_FAILURES,
) -> DataFrame:
    """Count the warnings under each rule for every user with a failure, sorting the log only once."""
    is_consecutive = F.col("next.failed")
    matches_pattern = is_consecutive & (
        micros_between("ts", "next.ts") < to_micros(within)
    )
    check_times = F.create_map(
        F.lit(True), "burst_check", F.lit(False), "no_reset_check"
    )
    is_burst_rule = F.col("resets")
    triggers_warning = all_not_null("check") & (F.col("fails") >= min_fails)

    def sum_once(col_name: str) -> Column:
        """Sum only the burst rule's rows to avoid double counting, as each failure appears under both check types."""
        return F.sum(F.when(is_burst_rule, F.col(col_name))).alias(col_name)

    return (
        _evaluate_failures(logins, within)
        .select(
            "user_id", "ts", "next", F.explode(check_times).alias("resets", "check")
        )
        .groupBy("user_id", "resets", "check")
        .agg(
            F.count("*").alias("fails"),
            F.count_if(is_consecutive).alias("consecutive_warnings"),
            F.count_if(matches_pattern).alias("pattern_warnings"),
        )
        .groupBy("user_id")
        .agg(
            sum_once("fails"),
            F.count_if(triggers_warning & is_burst_rule).alias("burst_warnings"),
            F.count_if(triggers_warning & ~is_burst_rule).alias("no_reset_warnings"),
            sum_once("consecutive_warnings"),
            sum_once("pattern_warnings"),
        )
    )


def _build_outcome_struct() -> Column:
    return F.struct("ts", is_failure().alias("failed"))


def _evaluate_failures(logins: DataFrame, within: timedelta) -> DataFrame:
    """Return each failure with its ``burst_check`` (null if cleared), ``no_reset_check`` and ``next`` attempt.

    Each failure also emits a synthetic probe row at ``ts - within``. The first failure after the probe
    determines ``burst_check``, and the first attempt after it determines ``no_reset_check``. Unlike
    a range frame, this runs in linear time regardless of how dense the attempts are.
    """
    ts, is_real = F.col("ts"), F.col("real")
    real_flags = F.when(is_failure(), F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(True))
    )
    attempts_with_probes = (
        filter_valid_attempts(logins)
        .withColumn("real", F.explode(real_flags))
        .withColumn("at", F.when(is_real, ts).otherwise(shift_timestamp(ts, -within)))
    )
    timeline = Timeline.of(
        attempts_with_probes, ["user_id"], ["at", "real", "seq"]
    ).following(
        next_attempt=nearest_non_null(F.when(is_real, _build_outcome_struct())),
        next_failure=cumulative_min(F.when(is_real & is_failure(), ts)),
        next_other=cumulative_min(F.when(is_real & ~is_failure(), ts)),
    )
    check_ts = F.col("burst_check")
    cleared_ts = F.col("cleared_ts")
    return (
        timeline.rows.filter(is_failure())
        .groupBy("user_id", "ts", "seq", "ip", "event_type")
        .agg(
            shift_timestamp(
                F.min(F.when(~is_real, F.col("next_failure"))), within
            ).alias("burst_check"),
            shift_timestamp(
                F.min(F.when(~is_real, F.col("next_attempt.ts"))), within
            ).alias("no_reset_check"),
            F.min(F.when(is_real, F.col("next_other"))).alias("cleared_ts"),
            F.struct(
                *(
                    F.min(F.when(is_real, F.col("next_attempt")[name])).alias(name)
                    for name in ("ts", "failed")
                )
            ).alias("next"),
        )
        .withColumn(
            "burst_check",
            F.when(cleared_ts.isNull() | (cleared_ts > check_ts), check_ts),
        )
    )
