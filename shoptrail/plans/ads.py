"""Ad click metrics by region, and click fraud filtering with a daily cap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_purchase, all_not_null
from shoptrail.functions.timestamps import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    tumbling_window_end,
    utc_day,
)
from shoptrail.operators.ranking import first_n, top_n
from shoptrail.operators.temporal_joins import asof_join
from shoptrail.operators.windows import SlidingWindows
from shoptrail.storage import materialize

# Maximum number of accepted clicks per user, ad and UTC day.
DAILY_CLICK_CAP = 100
PROVINCE_WINDOWS = SlidingWindows(HOUR, 5 * SECOND)


def count_clicks_by_province(
    clicks: DataFrame, windows: SlidingWindows = PROVINCE_WINDOWS
) -> DataFrame:
    """Count clicks as ``cnt`` per window and province, including null provinces. Supports batch and streaming."""
    return windows.count(clicks, ["province"])


def add_click_numbers(clicks: DataFrame, limit: int) -> DataFrame:
    """Return the earliest ``limit`` clicks per user, ad and UTC day, with a 1-based row number ``nth``.

    Clicks with a null user, ad or timestamp cannot be counted toward the cap and get ``nth = 0``.
    """
    is_countable = all_not_null("user_id", "ad_id", "ts")
    # Salt uncountable clicks with their ``seq`` so that null keys don't form one skewed group.
    salted = clicks.withColumns(
        {"_day": utc_day("ts"), "_apart": F.when(~is_countable, F.col("seq"))}
    )
    numbered = first_n(salted, ["user_id", "ad_id", "_day", "_apart"], limit)
    return numbered.select(
        *clicks.columns, F.when(is_countable, F.col("nth")).otherwise(0).alias("nth")
    )


def filter_within_cap(numbered_clicks: DataFrame, cap: int) -> DataFrame:
    """Keep the clicks whose row number is at most ``cap``."""
    return numbered_clicks.filter(F.col("nth") <= cap).drop("nth")


def build_blacklist_entries(numbered_clicks: DataFrame, cap: int) -> DataFrame:
    """Build a blacklist entry from the first click over the cap for each user, ad and day."""
    return numbered_clicks.filter(F.col("nth") == cap + 1).select(
        "user_id",
        "ad_id",
        utc_day("ts").alias("day"),
        F.col("ts").alias("flagged_ts"),
        F.lit(f"more than {cap} clicks on one ad in a day").alias("message"),
    )


def apply_click_cap(clicks: DataFrame, cap: int = DAILY_CLICK_CAP) -> DataFrame:
    """Keep the first ``cap`` clicks per user, ad and day. Exceeding the cap does not retract earlier clicks."""
    return filter_within_cap(add_click_numbers(clicks, cap), cap)


def build_blacklist(clicks: DataFrame, cap: int = DAILY_CLICK_CAP) -> DataFrame:
    """Return each user, ad and day with more than ``cap`` clicks, and the time the cap was exceeded."""
    return build_blacklist_entries(add_click_numbers(clicks, cap + 1), cap)


def count_daily_excess_clicks(
    clicks: DataFrame, cap: int = DAILY_CLICK_CAP
) -> DataFrame:
    """Count ``clicks`` and the ``excess`` over the cap per user, ad and day. Null users have zero excess."""
    excess = F.when(
        all_not_null("user_id"), F.greatest(F.col("clicks") - cap, F.lit(0))
    ).otherwise(0)
    return (
        clicks.filter(all_not_null("ad_id", "ts"))
        .groupBy("user_id", "ad_id", utc_day("ts").alias("day"))
        .agg(F.count("*").alias("clicks"))
        .withColumn("excess", excess)
    )


def summarize_fraud_impact(clicks: DataFrame, cap: int = DAILY_CLICK_CAP) -> DataFrame:
    """Summarize accepted clicks, dropped clicks and blacklisted users per ad and day."""
    return (
        count_daily_excess_clicks(clicks, cap)
        .groupBy("ad_id", "day")
        .agg(
            F.sum("clicks").alias("raw_clicks"),
            F.sum(F.col("clicks") - F.col("excess")).alias("passed_clicks"),
            F.sum("excess").alias("dropped_clicks"),
            F.count_if(F.col("excess") > 0).alias("blacklisted_users"),
        )
        .withColumn("dropped_share", F.col("dropped_clicks") / F.col("raw_clicks"))
    )


def rank_ads_by_province(
    clicks: DataFrame, n: int = 3, cap: int = DAILY_CLICK_CAP
) -> DataFrame:
    """Return the top ``n`` ads by accepted clicks per hour and province."""
    counts = (
        apply_click_cap(clicks.filter(all_not_null("ad_id", "ts")), cap)
        .groupBy(tumbling_window_end(HOUR), "province", "ad_id")
        .agg(F.count("*").alias("cnt"))
    )
    ranked = top_n(counts, ["window_end", "province"], "cnt", "ad_id", n)
    return ranked.select("window_end", "province", "rnk", "ad_id", "cnt")


def attribute_purchases(
    clicks: DataFrame,
    events: DataFrame,
    lookback: timedelta = DAY,
    cap: int = DAILY_CLICK_CAP,
) -> DataFrame:
    """Count accepted clicks, attributed purchases and distinct buyers per ad.

    Uses last-click attribution: the buyer's latest accepted click is credited if it is less than ``lookback`` old.
    """
    accepted_clicks = materialize(
        apply_click_cap(clicks.select("seq", "user_id", "ad_id", "ts").dropna(), cap)
    )
    purchases = events.filter(is_purchase() & all_not_null("user_id", "ts")).select(
        "seq", "user_id", "ts"
    )
    conversions = (
        asof_join(
            purchases,
            accepted_clicks,
            ["user_id"],
            F.struct("ad_id", "ts"),
            before="click",
        )
        .filter(micros_between("click.ts", "ts") < to_micros(lookback))
        .groupBy("click.ad_id")
        .agg(
            F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers")
        )
    )
    click_counts = accepted_clicks.groupBy("ad_id").agg(
        F.count("*").alias("passed_clicks")
    )
    return click_counts.join(conversions, "ad_id", "left").fillna(
        0, ["purchases", "buyers"]
    )
