"""Rank items by views and purchases over sliding windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import is_purchase, is_view, all_not_null
from shoptrail.functions.timestamps import (
    MILLISECOND,
    SECOND,
    period_index,
    shift_timestamp,
    format_utc_timestamp,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.timeline import Timeline, cumulative_max
from shoptrail.operators.windows import SlidingWindows
from shoptrail.plans.traffic import HOUR_SLIDING_WINDOWS
from shoptrail.storage import materialize

TOP_N_ITEMS = 3
PURCHASE_WATERMARK_DELAY = 10 * SECOND


def filter_item_views(events: DataFrame) -> DataFrame:
    return events.filter(is_view() & all_not_null("item_id", "ts"))


def filter_item_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_purchase() & all_not_null("item_id", "ts"))


def count_item_events(
    events: DataFrame, windows: SlidingWindows = HOUR_SLIDING_WINDOWS
) -> DataFrame:
    """Count ``views`` and ``purchases`` per item and window."""
    return windows.expand(_compute_item_count_runs(events, windows))


def rank_hot_items(
    events: DataFrame,
    n: int = TOP_N_ITEMS,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
) -> DataFrame:
    """Return the top ``n`` items by views per window."""
    return _rank_by_views(events, [], n, windows)


def rank_hot_items_by_category(
    events: DataFrame,
    n: int = TOP_N_ITEMS,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
) -> DataFrame:
    """Return the top ``n`` items by views per window and category, using each view's own ``category_id``, even if null."""
    return _rank_by_views(events, ["category_id"], n, windows)


def rank_hot_items_by_visitors(
    events: DataFrame,
    n: int = TOP_N_ITEMS,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
) -> DataFrame:
    """Return the top ``n`` items by distinct ``visitors`` per window, so one heavy user cannot skew the ranking."""
    runs = windows.runs_with_distinct(
        filter_item_views(events),
        ["item_id"],
        {"views": F.lit(True)},
        "visitors",
        F.col("user_id"),
    )
    ranked = windows.top(
        runs.filter(F.col("visitors") > 0), [], "visitors", "item_id", n
    )
    return ranked.select("window_end", "rnk", "item_id", "visitors", "views")


def format_report_line(key: str, unit: str) -> Column:
    """Format a ranked row as text, such as ``No1:  item_id=501  views=12``."""
    return F.format_string(
        f"No%s:  {key.upper() if key == 'url' else key}=%s  {unit}=%s",
        "rnk",
        key,
        "cnt",
    )


def format_leaderboards(ranked: DataFrame, key: str, unit: str) -> DataFrame:
    """Build one text ``report`` per window: the window end, then a ``format_report_line`` entry for each rank."""
    entry = F.struct("rnk", format_report_line(key, unit).alias("text"))
    entries = F.sort_array(F.collect_list(entry))["text"]
    header = F.concat(F.lit("time: "), format_utc_timestamp("window_end"))
    return ranked.groupBy("window_end").agg(
        F.concat_ws("\n", header, entries).alias("report")
    )


def find_leaderboard_streaks(
    ranked: DataFrame, windows: SlidingWindows = HOUR_SLIDING_WINDOWS
) -> DataFrame:
    """Return each item's streaks of consecutive windows in ``rank_hot_items``, with best rank and peak views.

    An item has at most one row per window, so partition size is bounded regardless of its traffic.
    """
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        ranked.withColumn(
            "stint", period_index("window_end", windows.slide) - row_number
        )
        .groupBy("item_id", "stint")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_count"),
            F.min("rnk").alias("best_rnk"),
            F.max("cnt").alias("peak_views"),
        )
        .drop("stint")
    )


def rank_rising_items(
    events: DataFrame,
    n: int = TOP_N_ITEMS,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
) -> DataFrame:
    """Return the top ``n`` items per window by ``gain`` in views over the window one window length earlier."""
    # Duplicate each view one window length later to get both counts on one row without a self-join.
    is_shifted = F.col("is_echo")
    with_shifted_views = (
        filter_item_views(events)
        .withColumn("is_echo", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "ts",
            F.when(is_shifted, shift_timestamp("ts", windows.size)).otherwise(
                F.col("ts")
            ),
        )
    )
    runs = windows.runs(
        with_shifted_views,
        ["item_id"],
        {"cnt": ~is_shifted, "previous_cnt": is_shifted},
    )
    rising_runs = runs.withColumn("gain", F.col("cnt") - F.col("previous_cnt")).filter(
        F.col("gain") > 0
    )
    ranked = windows.top(rising_runs, [], "gain", "item_id", n)
    return ranked.select("window_end", "rnk", "item_id", "cnt", "previous_cnt", "gain")


def compare_view_and_purchase_ranks(
    events: DataFrame,
    n: int = TOP_N_ITEMS,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
) -> DataFrame:
    """Return the top ``n`` items by views and by purchases per window, each with its exact rank on both metrics.

    To avoid fully sorting each window, a top item's rank is computed by counting the items ranked at or above it.
    """
    runs = materialize(_compute_item_count_runs(events, windows))
    scored = runs.select(
        "*", F.posexplode(F.array("views", "purchases")).alias("list", "score")
    ).filter("score > 0")
    item_columns = ["window_end", "item_id", "views", "purchases"]
    top_items = materialize(
        windows.top(scored, ["list"], "score", "item_id", n)
        .select(*item_columns)
        .distinct()
    )
    all_items = windows.expand(runs).select(
        "window_end", F.struct("item_id", "views", "purchases").alias("rival")
    )

    def ranks_at_or_above(metric: str) -> Column:
        item_count = F.col(metric)
        other_count = F.col(f"rival.{metric}")
        return (item_count > 0) & (
            (other_count > item_count)
            | (
                (other_count == item_count)
                & (F.col("rival.item_id") <= F.col("item_id"))
            )
        )

    return (
        lookup_join(all_items, top_items, "window_end", top_items.count())
        .filter(ranks_at_or_above("views") | ranks_at_or_above("purchases"))
        .groupBy(*item_columns)
        .agg(
            F.sum(F.when(ranks_at_or_above("views"), 1)).alias("view_rnk"),
            F.sum(F.when(ranks_at_or_above("purchases"), 1)).alias("purchase_rnk"),
        )
        .withColumn("conversion", F.try_divide("purchases", "views"))
    )


def count_late_purchases(
    events: DataFrame,
    watermark_delay: timedelta = PURCHASE_WATERMARK_DELAY,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
) -> DataFrame:
    """Count the purchases a streaming aggregation would have ``counted`` and ``dropped`` per window and item.

    The watermark for a message is the latest event time seen before it minus ``watermark_delay``. A window
    closes once the watermark reaches its last millisecond.
    """
    purchased_item_id = F.when(is_purchase(), F.col("item_id")).alias("item_id")
    arrivals = materialize(
        events.filter(all_not_null("ts")).select("seq", "ts", purchased_item_id)
    )
    purchases = (
        Timeline.of(arrivals, [], ["seq"])
        .preceding(latest=cumulative_max(F.col("ts")))
        .rows.filter(all_not_null("item_id"))
    )

    first_window = F.col("first_window")
    closed_count = F.col("closed")
    first_open = period_index(
        shift_timestamp("latest", MILLISECOND - watermark_delay), windows.slide
    )
    closed_windows = F.least(
        F.greatest(first_open - first_window, F.lit(0)), F.lit(windows.overlap)
    )
    purchase_counts = (
        purchases.withColumn("first_window", period_index("ts", windows.slide))
        .groupBy("item_id", first_window, closed_windows.alias("closed"))
        .count()
        .withColumns(
            {
                "last_window": first_window + (windows.overlap - 1),
                "first_open": first_window + closed_count,
            }
        )
    )
    is_open = period_index("window_end", windows.slide) > F.col("first_open")
    return (
        windows.expand(purchase_counts)
        .groupBy("window_end", "item_id")
        .agg(
            F.sum(F.when(is_open, F.col("count")).otherwise(0)).alias("counted"),
            F.sum(F.when(is_open, 0).otherwise(F.col("count"))).alias("dropped"),
        )
    )


def _compute_item_count_runs(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    return windows.runs(
        events.filter(all_not_null("item_id")),
        ["item_id"],
        {"views": is_view(), "purchases": is_purchase()},
    )


def _rank_by_views(
    events: DataFrame, group_cols: list[str], n: int, windows: SlidingWindows
) -> DataFrame:
    runs = windows.runs(
        filter_item_views(events), [*group_cols, "item_id"], {"cnt": F.lit(True)}
    )
    return windows.top(runs, group_cols, "cnt", "item_id", n).select(
        "window_end", *group_cols, "rnk", "item_id", "cnt"
    )
