"""Run jobs over stored logs, writing output to a new directory in the shared scratch space."""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import DAY, MINUTE, period_index
from shoptrail.jobs.run import Mode, OnMalformed, Run
from shoptrail.operators.increments import compute_split_boundaries, increment_index
from shoptrail.session import shuffle_width
from shoptrail.sources.formats import EventType
from shoptrail.sources.readers import ParquetFiles, Source
from shoptrail.storage import Location, new_scratch_path

# A replay uses at least MIN_INCREMENTS micro-batches, more if one would exceed the bytes per shuffle partition.
MIN_INCREMENTS = 3
BYTES_PER_PARTITION = 128 * 2**20

# Replays are not latency-sensitive, and a coarser interval needs less state.
REPLAY_INTERVAL = 5 * MINUTE

_SAMPLE_BYTES_PER_BOUNDARY = 64 * 2**10


def by_event_time() -> Column:
    """Order by event time, so the watermark advances steadily and no row is late under any watermark delay."""
    return F.unix_micros("ts")


def by_arrival() -> Column:
    """Order by original arrival sequence, preserving late and out-of-order rows."""
    return F.col("seq")


def by_day_and_arrival() -> Column:
    """Order by UTC day, then by arrival within each day, so no row is a full day late."""
    return period_index("ts", DAY) + F.asinh("seq") / 100


def run_batch(
    spark: SparkSession,
    job: Callable[..., None],
    *sources: Source,
    on_malformed: OnMalformed = OnMalformed.SKIP,
    **parameters: object,
) -> Run:
    """Run a job in batch mode."""
    return Run(spark, new_scratch_path(spark), Mode.BATCH, on_malformed).execute(
        job, *sources, **parameters
    )


def replay(
    spark: SparkSession,
    job: Callable[..., None],
    *logs: tuple[ParquetFiles, EventType | None],
    order: Callable[[], Column] = by_event_time,
    **parameters: object,
) -> Run:
    """Stream stored logs through a job until the input is exhausted, skipping malformed lines.

    Each log is filtered to its event type, if one is given, and split into increments by ``order``. The job runs
    continuously and receives each increment after it has processed the previous one.
    """
    total_bytes = sum(Location(spark, source.path).size() for source, _ in logs)
    num_increments = max(
        MIN_INCREMENTS,
        math.ceil(total_bytes / (BYTES_PER_PARTITION * shuffle_width(spark))),
    )
    replay_dfs = [
        _to_replay_rows(source.read(spark), event_type, order())
        for source, event_type in logs
    ]
    fraction = min(
        1.0, _SAMPLE_BYTES_PER_BOUNDARY * num_increments / max(total_bytes, 1)
    )
    sample_dfs = (
        _to_replay_rows(
            source.read(spark).sample(fraction, seed=0), event_type, order()
        )
        for source, event_type in logs
    )
    boundaries = compute_split_boundaries(
        reduce(DataFrame.union, (df.select("place") for df in sample_dfs)),
        "place",
        num_increments,
    )

    staging_dir = Location(spark, new_scratch_path(spark))
    stream_sources = []
    # Rows with a null sort key, such as malformed lines, can go in any increment, so distribute them by hash.
    hash_bucket = F.pmod(F.hash("row"), F.lit(num_increments))
    increment_col = F.when(F.col("place").isNull(), hash_bucket).otherwise(
        increment_index(F.col("place"), boundaries)
    )
    for log_index, df in enumerate(replay_dfs):
        df.select("row.*", increment_col.alias("increment")).write.partitionBy(
            "increment"
        ).parquet(f"{staging_dir.path}/{log_index}")
        stream_sources.append(
            ParquetFiles(
                f"{staging_dir.path}/{log_index}/delivered*", df.schema["row"].dataType
            )
        )

    def publish_increment(increment: int) -> None:
        for log_index in range(len(logs)):
            if (
                partition_dir := staging_dir / f"{log_index}/increment={increment}"
            ).exists():
                (staging_dir / f"{log_index}/delivered{increment}").publish(
                    partition_dir
                )

    publish_callbacks = [
        partial(publish_increment, increment) for increment in range(num_increments)
    ]
    run = Run(
        spark,
        new_scratch_path(spark),
        Mode.FINISH,
        OnMalformed.SKIP,
        interval=REPLAY_INTERVAL,
        feed=publish_callbacks,
    )
    run.execute(job, *stream_sources, **parameters)
    staging_dir.remove()
    return run


def _to_replay_rows(
    df: DataFrame, event_type: EventType | None, sort_key: Column
) -> DataFrame:
    """Filter to ``event_type``, if given, and return each stored record as ``row`` with its sort key as ``place``."""
    events_df = df if event_type is None else event_type.own_rows(df)
    if event_type is not None and "line" in df.columns:
        events_df = event_type.parse(events_df)
    return events_df.select(F.struct(*df.columns).alias("row"), sort_key.alias("place"))
