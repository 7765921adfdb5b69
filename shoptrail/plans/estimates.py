"""Approximate visitor and item metrics, computed with sketches whose size is independent of traffic volume."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import (
    DAY,
    HOUR,
    flatten_window_end,
    period_index,
    shift_timestamp,
    tumbling_window,
    utc_day,
)
from shoptrail.operators import bloom
from shoptrail.plans.traffic import filter_valid_views
from shoptrail.plans.trending import filter_item_views

# 2**14 HyperLogLog registers: 0.8% standard error in at most 16 KiB, and nearly exact at low cardinality.
HLL_PRECISION_BITS = 14

HEAVY_HITTER_SHARE = 0.01

# The error of a frequent-items sketch is bounded by this factor * total count / sketch size.
_FREQUENT_ITEMS_ERROR = 3.5


def _build_visitor_sketch() -> Column:
    return F.hll_sketch_agg("user_id", HLL_PRECISION_BITS)


def estimate_visitors_per_window(
    events: DataFrame, size: timedelta = HOUR
) -> DataFrame:
    """Compute exact views (``pv``) and approximate visitors (``uv_estimate``) per window, in batch or streaming."""
    windows = filter_valid_views(events).groupBy(tumbling_window(size))
    estimate = F.hll_sketch_estimate(_build_visitor_sketch())
    return flatten_window_end(
        windows.agg(F.count("*").alias("pv"), estimate.alias("uv_estimate"))
    )


def build_visitor_summaries(events: DataFrame) -> DataFrame:
    """Aggregate page views and a mergeable HyperLogLog ``sketch`` of visitors per hour and category."""
    return flatten_window_end(
        filter_valid_views(events)
        .filter(F.col("category_id").isNotNull())
        .groupBy(tumbling_window(HOUR), "category_id")
        .agg(F.count("*").alias("pv"), _build_visitor_sketch().alias("sketch"))
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Cube views and estimated visitors by day and category. A null dimension marks the total over that dimension."""
    merge_aggs = [F.sum("pv").alias("pv"), F.hll_union_agg("sketch").alias("sketch")]
    daily = summaries.groupBy(
        utc_day(shift_timestamp("window_end", -HOUR)).alias("day"), "category_id"
    ).agg(*merge_aggs)
    cubed = daily.cube("day", "category_id").agg(*merge_aggs)
    return cubed.select(
        "day", "category_id", "pv", F.hll_sketch_estimate("sketch").alias("uv_estimate")
    )


def find_heavy_hitter_items(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every item with at least ``min_share`` of a day's views, and no item with less than half of that.

    The sketch is sized for a maximum error of ``min_share / 8``, so the cutoff is set midway between the two bounds.
    """
    max_items_tracked = int(_FREQUENT_ITEMS_ERROR * 8 / min_share)
    top_items = F.call_function(
        "approx_top_k",
        F.col("item_id"),
        F.lit(int(2 / min_share)),
        F.lit(max_items_tracked),
    )
    return (
        filter_item_views(events)
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.count("*").alias("day_views"), top_items.alias("frequent"))
        .select(
            "day", F.inline("frequent").alias("item_id", "views_estimate"), "day_views"
        )
        .filter(F.col("views_estimate") >= 0.75 * min_share * F.col("day_views"))
    )


def estimate_total_visitors(events: DataFrame) -> int:
    return (
        filter_valid_views(events)
        .agg(F.hll_sketch_estimate(_build_visitor_sketch()))
        .first()[0]
    )


def get_daily_visitor_hashes(events: DataFrame) -> DataFrame:
    """Return distinct ``(epoch_day, visitor)`` pairs, where ``visitor`` is a one-to-one hash of the user ID."""
    return (
        filter_valid_views(events)
        .select(period_index("ts", DAY), F.xxhash64("user_id"))
        .toDF("epoch_day", "visitor")
        .distinct()
    )


def new_visitors(signatures: DataFrame, seen_filter: DataFrame) -> DataFrame:
    """Count daily visitors (``uv``) and estimate how many appear in neither an earlier day nor ``seen_filter``.

    ``signatures`` is the output of ``get_daily_visitor_hashes`` with Bloom signatures added. ``seen_filter`` must have
    the same schema and a day earlier than any in ``signatures``. Returning visitors are never counted as new, but
    Bloom filter false positives cause a few new visitors to be counted as returning.
    """
    combined = signatures.withColumn("is_visit", F.lit(True)).unionByName(
        seen_filter.withColumn("is_visit", F.lit(False))
    )
    return (
        bloom.flag_unseen(combined, "epoch_day")
        .filter("is_visit")
        .groupBy(F.date_from_unix_date(F.col("epoch_day").cast("int")).alias("day"))
        .agg(F.count("*").alias("uv"), F.count_if("unseen").alias("new_estimate"))
    )
