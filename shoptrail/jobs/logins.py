"""Jobs that detect repeated login failures. Each writes the ``warnings`` table, in batch or streaming mode."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.functions.timestamps import SECOND
from shoptrail.jobs.run import Output, Run
from shoptrail.plans import logins
from shoptrail.plans.logins import MIN_BURST_FAILURES, FAILURE_WINDOW
from shoptrail.sinks.tables import create_empty_df
from shoptrail.sources.formats import LOGIN
from shoptrail.sources.readers import Source
from shoptrail.streaming.settling import EventTimeBounds
from shoptrail.streaming.streaks import (
    detect_cross_period_failures,
    summarize_period_boundaries,
)

LOGIN_WATERMARK_DELAY = 3 * SECOND


def login_fail_bursts(
    run: Run,
    source: Source,
    *,
    within: timedelta = FAILURE_WINDOW,
    min_fails: int = MIN_BURST_FAILURES,
    disorder: timedelta = LOGIN_WATERMARK_DELAY,
) -> None:
    """Warn when a user has at least ``min_fails`` pending failures as a timer fires; a success resets the count."""
    rule = partial(logins.failure_bursts, within=within, min_fails=min_fails)
    run.emit_rule(
        _read_login_attempts(run, source, disorder),
        rule,
        _get_burst_time_range(within),
        "first_fail_ts",
        _write,
    )


def login_fail_no_reset(
    run: Run,
    source: Source,
    *,
    within: timedelta = FAILURE_WINDOW,
    min_fails: int = MIN_BURST_FAILURES,
    disorder: timedelta = LOGIN_WATERMARK_DELAY,
) -> None:
    """Flag the first failed login of each burst; a success does not reset the count."""
    rule = partial(logins.bursts_without_reset, within=within, min_fails=min_fails)
    run.emit_rule(
        _read_login_attempts(run, source, disorder),
        rule,
        _get_burst_time_range(within),
        "ts",
        _write,
    )


def login_fail_pattern(
    run: Run,
    source: Source,
    *,
    within: timedelta = FAILURE_WINDOW,
    disorder: timedelta = LOGIN_WATERMARK_DELAY,
) -> None:
    """Warn about each pair of consecutive failures by a user that are less than ``within`` apart."""
    rule = partial(logins.consecutive_failures, within=within)
    run.emit_rule(
        _read_login_attempts(run, source, disorder),
        rule,
        EventTimeBounds(back=within),
        "last_fail_ts",
        _write,
    )


def login_fail_consecutive(
    run: Run, source: Source, *, disorder: timedelta = LOGIN_WATERMARK_DELAY
) -> None:
    """Warn about each pair of consecutive failures by a user, regardless of the time between them.

    In streaming mode the rule runs on each finalized period, which reduces skew from hot users. A second query
    detects pairs that span periods, keeping one timestamp in state for each user whose last attempt failed.
    """
    attempts_df = _read_login_attempts(run, source, disorder)
    if not run.is_streaming:
        run.emit(logins.consecutive_failures(attempts_df), _write)
        return

    def evaluate_periods(finalized_df: DataFrame) -> DataFrame:
        warnings_df = logins.consecutive_failures(finalized_df).select(
            F.struct("*").alias("warning")
        )
        return warnings_df.unionByName(
            summarize_period_boundaries(finalized_df).select(
                F.struct("*").alias("ends")
            ),
            allowMissingColumns=True,
        )

    periods_table = run.table("stretches")
    periods_table.declare(
        evaluate_periods(create_empty_df(run.spark, attempts_df.schema)).schema
    )
    run.emit(
        EventTimeBounds().hold(attempts_df),
        lambda finalized_df, out: out.store(
            periods_table, evaluate_periods(finalized_df)
        ),
    )
    periods_df = periods_table.follow()
    cross_period_df = detect_cross_period_failures(
        periods_df.filter(all_not_null("ends")).select("ends.*")
    )
    run.emit(
        periods_df.filter(all_not_null("warning"))
        .select("warning.*")
        .union(cross_period_df),
        _write,
        "warnings",
        stage=1,
    )


def _read_login_attempts(run: Run, source: Source, disorder: timedelta) -> DataFrame:
    return logins.filter_valid_attempts(run.read(source, LOGIN, disorder, reread=True))


def _get_burst_time_range(within: timedelta) -> EventTimeBounds:
    """Look back twice ``within``: a timer starts up to ``within`` before its burst, and an earlier timer may overlap."""
    return EventTimeBounds(back=2 * within, ahead=within)


def _write(warnings: DataFrame, out: Output) -> None:
    out.write("warnings", warnings)
