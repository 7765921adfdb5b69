"""Time arithmetic on epoch microseconds, which keeps results independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZERO_DURATION = timedelta(0)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(ts: Column | str, length: timedelta) -> Column:
    """Return the index of the fixed-length, epoch-aligned period containing ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(length))


def period_end(index: Column, length: timedelta) -> Column:
    """Return the exclusive end of the period with the given index."""
    return F.timestamp_micros((index + 1) * to_micros(length))


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds only if they are non-zero."""
    since_epoch = F.unix_micros(ts) * F.expr("INTERVAL '0.000001' SECOND")
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def tumbling_window_end(size: timedelta, ts: str = "ts") -> Column:
    """Return the end of the tumbling window containing ``ts``, aliased as ``window_end``."""
    return period_end(period_index(ts, size), size).alias("window_end")


def tumbling_window(size: timedelta) -> Column:
    """Return the tumbling ``window`` struct. Streaming groups keyed by it close when the watermark passes their end."""
    return F.window("ts", format_interval(size))


def flatten_window_end(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with a leading ``window_end`` column."""
    return df.select(
        F.col("window.end").alias("window_end"), *df.drop("window").columns
    )
