"""Run a batch rule with bounded lookback and lookahead on an out-of-order stream.

Event time is divided into short periods. A windowed aggregation buffers each period's events, plus
the lookback and lookahead that the rule needs, until the watermark closes the window. The unchanged
batch rule then runs on them, and each result is emitted only for the period containing its timestamp.

State is keyed by the event itself, so a hot user or order key is spread across all tasks, and an
event is evicted as soon as its last window closes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import (
    ZERO_DURATION,
    SECOND,
    format_interval,
    period_end,
    period_index,
    shift_timestamp,
)


@dataclass(frozen=True)
class EventTimeBounds:
    """The lookback (``back``) and lookahead (``ahead``) around a result's timestamp that cover its input events.

    A longer ``shortest_period`` increases latency, but fewer events fall into two overlapping windows.
    """

    back: timedelta = ZERO_DURATION
    ahead: timedelta = ZERO_DURATION
    shortest_period: timedelta = SECOND

    @property
    def period(self) -> timedelta:
        """The slide duration: at least lookback plus lookahead, so each event is buffered in at most two windows."""
        return max(self.back + self.ahead, self.shortest_period)

    def hold(self, events: DataFrame) -> DataFrame:
        """Buffer a watermarked stream until each period's window closes. Requires a unique ``seq``."""
        window = F.window(
            "ts",
            format_interval(self.back + self.period + self.ahead),
            format_interval(self.period),
        )
        other_columns = events.drop("ts").columns
        buffered_df = events.groupBy(
            window, F.unix_micros("ts").alias("micros"), *other_columns
        ).count()
        period = period_index(F.col("window.start"), self.period).alias("_period")
        return buffered_df.select(
            period, F.timestamp_micros("micros").alias("ts"), *other_columns
        )

    def release(self, batch_df: DataFrame) -> tuple[DataFrame, Column, Column]:
        """Return the deduplicated events in a micro-batch of ``hold``, and the ``[start, end)`` range they finalize."""
        first, last = map(
            F.lit, batch_df.agg(F.min("_period"), F.max("_period")).first()
        )
        event_period = period_index(shift_timestamp("ts", -self.back), self.period)
        deduped_df = batch_df.filter(
            F.col("_period") == F.least(F.greatest(event_period, first), last)
        ).drop("_period")
        start, end = (
            shift_timestamp(period_end(index.cast("long"), self.period), self.back)
            for index in (first - 1, last)
        )
        return deduped_df, start, end

    def apply(
        self,
        batch_df: DataFrame,
        rule: Callable[[DataFrame], DataFrame],
        result_time: str,
    ) -> DataFrame:
        """Apply ``rule`` to a micro-batch of ``hold`` and return only the finalized results.

        ``result_time`` is a SQL expression for the timestamp of the event that a result belongs to.
        """
        events, start, end = self.release(batch_df)
        return rule(events).filter(
            (F.expr(result_time) >= start) & (F.expr(result_time) < end)
        )
