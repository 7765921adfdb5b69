"""As-of and time-range joins that avoid a cross product of each key's rows."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import MILLISECOND, period_index, shift_timestamp
from shoptrail.operators.skew import CHUNKS_PER_PARTITION, Salting, fingerprint
from shoptrail.operators.timeline import Timeline, cumulative_count, nearest_non_null
from shoptrail.session import shuffle_width

# A hot bucket is salted into cells of about this many rows per side, or about a million pairs at most.
ROWS_PER_CELL = 1024
MAX_HOT_BUCKETS = 2**14
_SKEW_SAMPLE_INTERVAL = 16


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value: Column,
    before: str,
    after: str | None = None,
) -> DataFrame:
    """Add to each left row the ``value`` of the nearest right rows with the same keys.

    Column ``before`` comes from the last right row at or before the left row's timestamp, and ``after``,
    if given, from the first one strictly after it. Both sides need ``seq`` and a non-null ``ts``.
    """
    combined = left.withColumn("_asks", F.lit(True)).unionByName(
        right.select(
            *keys, "ts", "seq", F.lit(False).alias("_asks"), value.alias("_value")
        ),
        allowMissingColumns=True,
    )
    nearest_value = nearest_non_null(F.col("_value"))
    timeline = Timeline.of(combined, keys, ["ts", "_asks", "seq"]).preceding(
        **{before: nearest_value}
    )
    if after:
        timeline = timeline.following(**{after: nearest_value})
    return timeline.rows.filter("_asks").drop("_asks", "_value")


def count_following(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
    name: str,
) -> DataFrame:
    """Add to each left row the number of right rows with the same keys and a timestamp in ``[ts, ts + duration)``.

    Computed as the difference between the running counts at the two bounds. Left rows need a unique ``seq``.
    """
    range_bounds = F.array(
        F.struct(F.col("ts").alias("_at"), F.lit(-1).alias("_sign")),
        F.struct(shift_timestamp("ts", duration).alias("_at"), F.lit(1).alias("_sign")),
    )
    combined = left.select(
        "*", F.inline(range_bounds), F.lit(False).alias("_counts")
    ).unionByName(
        right.select(
            *keys, "seq", F.col("ts").alias("_at"), F.lit(True).alias("_counts")
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(combined, keys, ["_at", "_counts", "seq"]).preceding(
        _passed=cumulative_count(F.col("_counts"))
    )
    return (
        timeline.rows.filter(~F.col("_counts"))
        .groupBy(*left.columns)
        .agg(F.sum(F.col("_passed") * F.col("_sign")).alias(name))
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower: timedelta,
    upper: timedelta,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join batch or streaming inputs on ``key`` where ``left_ts + lower <= right_ts <= left_ts + upper``.

    A time bucket is added to the join key, so a hot key spreads over many tasks and only rows that are close
    in time are compared. Each left row is exploded into the one or two buckets that its range overlaps. In batch
    mode, hot buckets are salted on both sides, since even a modest number of rows can produce many pairs.

    ``keep_unmatched`` makes it a full outer join. This requires batches of distinct rows with non-null keys and times.
    """
    if lower > upper:
        raise ValueError(f"the lower bound {lower} lies above the upper bound {upper}")
    bucket_width = max(4 * (upper - lower), MILLISECOND)
    bucket_keys = [key, "_bucket"]
    left_buckets = F.sequence(
        period_index(shift_timestamp(left_ts, lower), bucket_width),
        period_index(shift_timestamp(left_ts, upper), bucket_width),
    )
    left_df = left.withColumn("_bucket", F.explode(left_buckets))
    right_df = right.withColumn("_bucket", period_index(right_ts, bucket_width))
    left_salting, right_salting = _plan_skew_salting(left_df, right_df, bucket_keys)
    join_keys = list(dict.fromkeys(left_salting.columns + right_salting.columns))
    # Each copy of a replicated row has weight 1 / copies. The row is unmatched if its unmatched weights sum to 1.
    left_df = right_salting.replicate(left_salting.scatter(left_df)).withColumn(
        "_left", 1 / (F.size(left_buckets) * right_salting.ways)
    )
    right_df = left_salting.replicate(right_salting.scatter(right_df)).withColumn(
        "_right", 1 / left_salting.ways
    )
    if join_keys != bucket_keys:
        # Repartition explicitly: adaptive query execution coalesces by byte size and would undo the salting.
        num_partitions = shuffle_width(left.sparkSession)
        left_df = left_df.repartition(num_partitions, *join_keys)
        right_df = right_df.repartition(num_partitions, *join_keys)

    # Structured Streaming needs the bounds as interval literals to tell when it can evict join state.
    in_range = F.col(right_ts).between(
        F.col(left_ts) + F.lit(lower), F.col(left_ts) + F.lit(upper)
    )
    key_conditions = [F.col(name) == F.col(f"_right_{name}") for name in join_keys]
    right_df = right_df.withColumnsRenamed(
        {name: f"_right_{name}" for name in join_keys}
    )
    output_cols = [*left.columns, *right.drop(key).columns]
    if not keep_unmatched:
        return left_df.join(right_df, [*key_conditions, in_range]).select(*output_cols)
    joined = left_df.join(right_df, [*key_conditions, in_range], "full").withColumn(
        key, F.coalesce(key, f"_right_{key}")
    )
    is_unmatched = F.isnull(F.col("_left") + F.col("_right"))
    unmatched = (
        joined.filter(is_unmatched)
        .groupBy(*output_cols)
        .agg(F.sum(F.coalesce("_left", "_right")).alias("_share"))
    )
    return (
        joined.filter(~is_unmatched)
        .select(*output_cols)
        .union(unmatched.filter(F.col("_share") == 1).drop("_share"))
    )


def _plan_skew_salting(
    left: DataFrame, right: DataFrame, place: Sequence[str]
) -> tuple[Salting, Salting]:
    """Choose each side's salting on the ``place`` columns by sampling. Streams cannot be sampled and are not salted."""
    left_hot_keys = defaultdict(list)
    right_hot_keys = defaultdict(list)
    if not left.isStreaming:
        sides = (
            df.select(*place, F.lit(df is left).alias("is_left")).dropna()
            for df in (left, right)
        )
        sample = DataFrame.union(*sides).sample(1 / _SKEW_SAMPLE_INTERVAL, seed=0)
        bucket_sizes = sample.groupBy(fingerprint(place)).agg(
            (F.count_if("is_left") * _SKEW_SAMPLE_INTERVAL).alias("left"),
            (F.count_if(~F.col("is_left")) * _SKEW_SAMPLE_INTERVAL).alias("right"),
        )
        expected_pairs = (F.col("left") + 1.0) * (F.col("right") + 1)
        hot_buckets = bucket_sizes.filter(
            F.greatest("left", "right") > ROWS_PER_CELL
        ).orderBy(expected_pairs.desc())
        max_splits = CHUNKS_PER_PARTITION * shuffle_width(left.sparkSession)
        for bucket_hash, *counts in hot_buckets.limit(MAX_HOT_BUCKETS).collect():
            for hot_keys, count in zip((left_hot_keys, right_hot_keys), counts):
                if count > ROWS_PER_CELL:
                    hot_keys[
                        2 ** min(count // ROWS_PER_CELL, max_splits).bit_length()
                    ].append(bucket_hash)
    return Salting(place, left_hot_keys, "_left_salt"), Salting(
        place, right_hot_keys, "_right_salt"
    )
