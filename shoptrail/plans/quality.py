"""Data quality checks on the logs: malformed lines, late-arriving events and duplicates."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.functions.timestamps import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    utc_day,
)
from shoptrail.operators.timeline import Timeline, cumulative_max
from shoptrail.sources.formats import LineFormat

CANDIDATE_WATERMARK_DELAYS = (
    MILLISECOND,
    3 * SECOND,
    10 * SECOND,
    MINUTE,
    10 * MINUTE,
    HOUR,
    6 * HOUR,
)


def validate_lines(source: str, lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return ``source``, ``seq``, ``feed``, ``reason`` and ``raw`` per line; the last two are null for valid lines."""
    with_feed = (
        lines
        if "feed" in lines.columns
        else lines.withColumn("feed", F.lit(None).cast("string"))
    )
    return _select_validation_results(source, line_format.parse(with_feed))


def check_feeds(
    source: str, lines: DataFrame, line_formats: Sequence[LineFormat]
) -> DataFrame:
    """Run ``validate_lines`` with the format named by each line's ``feed``, rejecting other feeds as ``unknown_feed``."""
    feed = F.col("feed")
    unknown_feed_lines = lines.filter(
        feed.isNull() | ~feed.isin([line_format.name for line_format in line_formats])
    )
    feed_results = [
        validate_lines(source, lines.filter(feed == line_format.name), line_format)
        for line_format in line_formats
    ]
    return reduce(
        DataFrame.unionByName,
        feed_results,
        _select_validation_results(
            source, unknown_feed_lines.withColumn("reason", F.lit("unknown_feed"))
        ),
    )


def count_validation_results(results: DataFrame) -> DataFrame:
    """Count ``accepted`` and ``rejected`` lines per source and feed."""
    return results.groupBy("source", "feed").agg(
        F.count_if(~all_not_null("reason")).alias("accepted"),
        F.count("reason").alias("rejected"),
    )


def summarize_lateness(
    logs: Mapping[str, DataFrame], watermark_delays: Mapping[str, timedelta]
) -> DataFrame:
    """Count out-of-order rows per log and day, and report their maximum lag behind the latest event time seen.

    ``watermark_delays`` maps each log to the watermark delay its jobs use.
    """
    lag = F.col("lag")
    delay_by_source = F.map_from_arrays(
        F.lit(list(watermark_delays)),
        F.lit([to_micros(delay) for delay in watermark_delays.values()]),
    )
    return (
        _compute_event_lags(logs)
        .groupBy("source", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(lag > 0).alias("out_of_order"),
            F.count_if(lag > delay_by_source[F.col("source")]).alias("beyond_delay"),
            floor_div(F.max(lag), to_micros(MILLISECOND)).alias("max_lag_ms"),
        )
    )


def compare_watermark_delays(
    logs: Mapping[str, DataFrame],
    delays: Sequence[timedelta] = CANDIDATE_WATERMARK_DELAYS,
) -> DataFrame:
    """Count the rows that would arrive behind the watermark per log and candidate delay."""
    late_counts = (
        F.struct(
            F.lit(delay // MILLISECOND).cast("long").alias("disorder_ms"),
            F.count_if(F.col("lag") > to_micros(delay)).alias("late_rows"),
        )
        for delay in delays
    )
    return (
        _compute_event_lags(logs)
        .groupBy("source")
        .agg(F.count("*").alias("total_rows"), F.array(*late_counts).alias("outcomes"))
        .select("source", F.inline("outcomes"), "total_rows")
        .withColumn("late_share", F.col("late_rows") / F.col("total_rows"))
    )


def summarize_duplicates(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct ``events``, duplicates (``extra_rows``) and the ``most_copies`` of any event per log and day."""
    event_counts = (
        df.groupBy(*df.drop("seq").columns)
        .count()
        .select(F.lit(name).alias("source"), "ts", "count")
        for name, df in logs.items()
    )
    return (
        reduce(DataFrame.union, event_counts)
        .groupBy("source", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.sum(F.col("count") - 1).alias("extra_rows"),
            F.max("count").alias("most_copies"),
        )
    )


def _compute_event_lags(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``source``, ``ts`` and ``lag``, the microseconds each row is behind its log's latest event time so far."""
    indexed_logs = (
        df.filter(all_not_null("ts")).select(F.lit(index).alias("log"), "seq", "ts")
        for index, df in enumerate(logs.values())
    )
    timeline = Timeline.of(
        reduce(DataFrame.union, indexed_logs), ["log"], ["seq"]
    ).preceding(latest=cumulative_max(F.col("ts")))
    lag = micros_between("ts", F.greatest("latest", "ts"))
    return timeline.rows.select(
        F.get(F.lit(list(logs)), "log").alias("source"), "ts", lag.alias("lag")
    )


def _select_validation_results(source: str, validated: DataFrame) -> DataFrame:
    raw = F.when(all_not_null("reason"), F.col("line"))
    return validated.select(
        F.lit(source).alias("source"), "seq", "feed", "reason", raw.alias("raw")
    )
