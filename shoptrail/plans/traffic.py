"""Windowed traffic metrics: page views, unique visitors and URL hits."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_purchase, is_view, all_not_null
from shoptrail.functions.hashing import BITMAP_BITS, bitmap_position
from shoptrail.functions.timestamps import (
    HOUR,
    MINUTE,
    SECOND,
    flatten_window_end,
    tumbling_window_end,
    tumbling_window,
)
from shoptrail.operators.ranking import first_n, top_n
from shoptrail.operators.timeline import Timeline, cumulative_count
from shoptrail.operators.windows import SlidingWindows
from shoptrail.streaming.dedup import deduplicate_rows

PAGE_VIEW_WINDOW = 5 * SECOND
HOUR_SLIDING_WINDOWS = SlidingWindows(HOUR, 5 * MINUTE)
MINUTE_SLIDING_WINDOWS = SlidingWindows(MINUTE, 5 * SECOND)
AUDIT_BITMAP_BITS = (12, 16, 20, 27, 29)

# Matches URLs of static assets that a browser loads along with a page.
STATIC_FILE_PATTERN = r"\.(css|js|png|jpg|gif|svg|ico|woff2?)(\?|\z)"


def filter_valid_views(events: DataFrame) -> DataFrame:
    """Return page views with a non-null user ID and timestamp."""
    return events.filter(is_view() & all_not_null("user_id", "ts"))


def page_views(
    events: DataFrame, window_size: timedelta = PAGE_VIEW_WINDOW
) -> DataFrame:
    """Count page views (``pv``) per window. Supports batch and streaming."""
    return flatten_window_end(
        events.filter(is_view())
        .groupBy(tumbling_window(window_size))
        .agg(F.count("*").alias("pv"))
    )


def unique_visitors(events: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Count exact unique visitors (``uv``) per window. Supports batch and append-mode streaming."""
    visitors = (
        filter_valid_views(events)
        .groupBy(tumbling_window(window_size), "user_id")
        .count()
    )
    return flatten_window_end(visitors.groupBy("window").agg(F.count("*").alias("uv")))


def count_bitmap_visitors(
    events: DataFrame, window_size: timedelta = HOUR, bits: int = BITMAP_BITS
) -> DataFrame:
    """Estimate ``uv`` per window as the number of set bitmap positions. Supports batch and update-mode streaming.

    Visitors that hash to the same position count once, which bounds a window's state at ``2**bits`` entries.
    """
    positions = filter_valid_views(events).select(
        tumbling_window(window_size), bitmap_position("user_id", bits).alias("position")
    )
    set_bits = (
        deduplicate_rows(positions) if events.isStreaming else positions.distinct()
    )
    return flatten_window_end(set_bits.groupBy("window").agg(F.count("*").alias("uv")))


def add_running_visitor_count(
    events: DataFrame, window_size: timedelta = HOUR, bits: int = BITMAP_BITS
) -> DataFrame:
    """Return each view with ``uv``, its window's running bitmap count up to and including that view."""
    views = filter_valid_views(events).select(
        "seq", tumbling_window_end(window_size), "ts", "user_id"
    )
    positions = views.withColumn("position", bitmap_position("user_id", bits))
    # Duplicate the first view at each bit position as a marker row sorted just before it. Only markers are counted.
    marker_rows = first_n(positions, ["window_end", "position"], 1).select(
        *views.columns, F.lit(False).alias("reports")
    )
    output_rows = views.withColumn("reports", F.lit(True))
    timeline = Timeline.of(
        output_rows.unionByName(marker_rows),
        ["window_end"],
        ["ts", "seq", "reports"],
        sample_from=output_rows,
    )
    running_counts = timeline.preceding(uv=cumulative_count(~F.col("reports"))).rows
    return running_counts.filter("reports").select("seq", "window_end", "ts", "uv")


def count_sliding_visitors(
    events: DataFrame, windows: SlidingWindows = HOUR_SLIDING_WINDOWS
) -> DataFrame:
    """Count page views (``pv``) and exact unique visitors (``uv``) per sliding window."""
    views = events.filter(is_view())
    return windows.expand(
        windows.runs_with_distinct(
            views, [], {"pv": F.lit(True)}, "uv", F.col("user_id")
        )
    )


def audit_bitmap_sizes(
    events: DataFrame,
    bit_widths: Sequence[int] = AUDIT_BITMAP_BITS,
    window_size: timedelta = HOUR,
) -> DataFrame:
    """Count the visitors ``lost`` to hash collisions per window and bit width."""
    visitors = (
        filter_valid_views(events)
        .select(tumbling_window_end(window_size), "user_id")
        .distinct()
    )
    bitmap_sizes = (
        F.struct(F.lit(bits).alias("bits"), F.lit(2**bits).cast("long").alias("slots"))
        for bits in bit_widths
    )
    return (
        visitors.select(
            "window_end", bitmap_position("user_id", max(bit_widths)).alias("widest")
        )
        .select("*", F.inline(F.array(*bitmap_sizes)))
        .groupBy("window_end", "bits")
        .agg(
            F.count("*").alias("uv_exact"),
            F.count_distinct(F.col("widest") % F.col("slots")).alias("uv_hashed"),
        )
        .withColumn("lost", F.col("uv_exact") - F.col("uv_hashed"))
    )


def aggregate_hourly_activity(events: DataFrame) -> DataFrame:
    """Count views and purchases per hour and user, the minimum state needed to recompute past hours exactly."""
    return (
        events.filter(all_not_null("ts") & (is_view() | is_purchase()))
        .groupBy(tumbling_window_end(HOUR), "user_id")
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )


def compute_hourly_totals(activity: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_hourly_activity`` results into views, visitors, purchases and buyers per hour."""
    user_totals = activity.groupBy("window_end", "user_id").agg(
        F.sum("views").alias("seen"), F.sum("purchases").alias("bought")
    )
    return user_totals.groupBy("window_end").agg(
        F.sum("seen").alias("pv"),
        F.count_if(all_not_null("user_id") & (F.col("seen") > 0)).alias("uv"),
        F.sum("bought").alias("purchases"),
        F.count_if(all_not_null("user_id") & (F.col("bought") > 0)).alias("buyers"),
    )


def find_undercounted_windows(
    complete_counts: DataFrame, streaming_counts: DataFrame
) -> DataFrame:
    """Return windows where the stream undercounted page views, with the difference as ``dropped``."""
    joined = complete_counts.join(
        streaming_counts.withColumnRenamed("pv", "counted"), "window_end", "left"
    )
    dropped = F.col("pv") - F.zeroifnull("counted")
    return joined.select("window_end", dropped.alias("dropped")).filter(
        F.col("dropped") > 0
    )


def count_url_hits(
    hits: DataFrame, windows: SlidingWindows = MINUTE_SLIDING_WINDOWS
) -> DataFrame:
    """Count hits (``cnt``) per URL and window. Supports batch and streaming."""
    return windows.count(hits, ["url"])


def rank_ips_by_hits(
    hits: DataFrame, n: int = 5, window_size: timedelta = HOUR
) -> DataFrame:
    """Return the top ``n`` IPs by hits per window, with metrics that distinguish crawlers from gateways.

    A crawler requests many distinct ``urls`` and few static files; a gateway serves many authenticated ``users``.
    """
    ip_stats = hits.groupBy(tumbling_window_end(window_size), "ip").agg(
        F.count("*").alias("hits"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct(F.nullif(F.col("user_name"), F.lit("-"))).alias("users"),
        F.count_if(F.col("url").rlike(STATIC_FILE_PATTERN)).alias("static_hits"),
    )
    ranked = top_n(ip_stats, ["window_end"], "hits", "ip", n)
    return ranked.select(
        "window_end", "rnk", "ip", "hits", "urls", "users", "static_hits"
    )
