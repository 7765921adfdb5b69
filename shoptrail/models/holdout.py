"""Hold out the last day of an event log to evaluate a model on unseen data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import DAY, to_micros, period_index


def get_last_event_day(events: DataFrame) -> int:
    """Return the day of the latest event, or 0 if there are no events."""
    return events.agg(period_index(F.max("ts"), DAY)).first()[0] or 0


def is_before_day(day: int) -> Column:
    return F.col("ts") < F.timestamp_micros(F.lit(day * to_micros(DAY)))
