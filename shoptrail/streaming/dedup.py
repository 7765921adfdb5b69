"""Deduplication of streaming events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import MILLISECOND, tumbling_window
from shoptrail.operators.combine import prune_to_local_top_n


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, on arrival. Duplicates are pruned locally before the shuffle to the state store."""
    return prune_to_local_top_n(df, df.columns).dropDuplicates()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, ignoring ``seq``. In a stream, an event's state is evicted once the watermark passes it."""
    values_df = events.drop("seq")
    if not events.isStreaming:
        return values_df.distinct()
    # Use a window as the event time; with ``ts`` itself, an event exactly at the watermark would count as late.
    windowed_df = values_df.select("*", tumbling_window(MILLISECOND)).withColumn(
        "ts", F.unix_micros("ts")
    )
    return (
        deduplicate_rows(windowed_df)
        .drop("window")
        .withColumn("ts", F.timestamp_micros("ts"))
    )
