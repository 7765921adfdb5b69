"""Watermarking and end-of-input signaling for streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import MILLISECOND, format_interval
from shoptrail.storage import Location

# About 30,000 years in the future: later than any event time plus any watermark delay.
END_OF_TIME_EPOCH_SECOND = 10**12


def end_of_time_timestamp() -> Column:
    return F.timestamp_seconds(F.lit(END_OF_TIME_EPOCH_SECOND))


class EndOfInputSignal:
    """A marker file that advances a stream's watermark past every window and deadline.

    Spark closes a window only when a later event arrives, so without this signal the last windows of a
    bounded input would never close.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self._flag = folder / "reached"

    def is_reached(self) -> bool:
        return self._flag.exists()

    def announce(self) -> None:
        if not self.is_reached():
            self._flag.write_text("end of input\n")

    def attach(self, events: DataFrame) -> DataFrame:
        """Union ``events`` with the signal, which appears as one sentinel row with only an end-of-time ``ts``."""
        self._folder.make_folder()
        signal_df = events.sparkSession.readStream.text(self._folder.path).select(
            end_of_time_timestamp().alias("ts")
        )
        return events.unionByName(signal_df, allowMissingColumns=True)


def with_watermark(events: DataFrame, delay: timedelta, metric_name: str) -> DataFrame:
    """Add a watermark that allows events up to ``delay`` behind the latest ``ts``, and drop rows with a null ``ts``.

    Every event advances the watermark, even if it is filtered out downstream, so rare event types are reported
    as promptly as common ones. This relies on the observed metric ``metric_name``, which blocks predicate pushdown.
    """
    if delay < MILLISECOND:
        raise ValueError(
            "allow at least one millisecond of disorder, or events that share a time may be lost"
        )
    is_event = F.col("ts") < end_of_time_timestamp()
    return (
        events.withWatermark("ts", format_interval(delay))
        .observe(metric_name, F.count_if(is_event).alias("events"))
        .filter(is_event)
    )
