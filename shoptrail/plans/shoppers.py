"""Shopper behaviour analytics: sessions, funnels, cart abandonment, basket analysis and retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    is_cart,
    is_favourite,
    is_purchase,
    is_view,
    all_not_null,
)
from shoptrail.functions.timestamps import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_day,
)
from shoptrail.operators.cooccurrence import count_repeated_pairs
from shoptrail.operators.funnel import compute_funnel
from shoptrail.operators.graphs import page_rank
from shoptrail.operators.timeline import (
    Timeline,
    cumulative_max,
    cumulative_min,
    nearest_non_null,
)
from shoptrail.plans.traffic import filter_valid_views

SESSION_GAP = 30 * MINUTE


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session. Inactivity longer than ``gap`` starts a new session."""
    ts = F.col("ts")
    starts_session = F.col("previous_ts").isNull() | (
        micros_between("previous_ts", ts) > to_micros(gap)
    )
    return (
        Timeline.of(events.filter(all_not_null("user_id", "ts")), ["user_id"])
        .preceding(previous_ts=cumulative_max(ts))
        .preceding(latest_start=cumulative_max(F.when(starts_session, ts)))
        .rows.groupBy(
            "user_id",
            F.when(starts_session, ts)
            .otherwise(F.col("latest_start"))
            .alias("start_ts"),
        )
        .agg(
            F.max(ts).alias("end_ts"),
            F.count("*").alias("actions"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
            F.count_distinct("item_id").alias("distinct_items"),
        )
    )


def build_purchase_funnel(events: DataFrame) -> DataFrame:
    """Count users per item at each ordered funnel step: view, add to cart or favourite, then purchase."""
    steps = {
        "viewers": is_view(),
        "interested": is_cart() | is_favourite(),
        "buyers": is_purchase(),
    }
    user_funnels = compute_funnel(
        events.filter(all_not_null("user_id", "item_id", "ts")),
        ["user_id", "item_id"],
        steps,
    )
    return user_funnels.groupBy("item_id").agg(
        *(F.count_if(step).alias(step) for step in steps)
    )


def find_abandoned_carts(events: DataFrame, timeout: timedelta = DAY) -> DataFrame:
    """Return add-to-cart events where the user did not purchase the item in less than ``timeout``.

    The status is ``pending`` if the timeout has not elapsed by the end of the log, otherwise ``abandoned``.
    """
    valid_events = events.filter(all_not_null("user_id", "item_id", "ts"))
    max_event_ts = valid_events.agg(F.max("ts")).scalar()
    timeline = Timeline.of(
        valid_events.filter(is_cart() | is_purchase()), ["user_id", "item_id"]
    )
    carts = timeline.following(
        bought_ts=cumulative_min(F.when(is_purchase(), F.col("ts")))
    ).rows.filter(is_cart())
    deadline = shift_timestamp("ts", timeout)
    return carts.filter(
        F.col("bought_ts").isNull() | (F.col("bought_ts") >= deadline)
    ).select(
        "seq",
        "user_id",
        "item_id",
        F.col("ts").alias("cart_ts"),
        F.when(deadline <= max_event_ts, "abandoned")
        .otherwise("pending")
        .alias("status"),
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute retention by ``cohort_day`` (the day of a user's first view) and ``days_later``.

    Both window partitions hold at most one row per day, regardless of user or cohort traffic.
    """
    return (
        filter_valid_views(events)
        .select("user_id", utc_day("ts").alias("day"))
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_day",
            F.datediff("day", "cohort_day").cast("long").alias("days_later"),
        )
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def find_co_purchased_items(events: DataFrame) -> DataFrame:
    """Return item pairs with at least two buyers in common. ``lift`` is observed over expected co-occurrence."""
    purchases = events.filter(is_purchase() & all_not_null("user_id", "item_id"))
    baskets = purchases.select(
        F.col("user_id").alias("basket"), F.col("item_id").alias("member")
    ).distinct()
    total_buyers = purchases.agg(F.count_distinct("user_id")).scalar()
    sorted_pair = F.sort_array(
        F.array(
            *(
                F.struct(f"{side}.member", f"{side}.baskets")
                for side in ("major", "minor")
            )
        )
    )
    pairs = count_repeated_pairs(baskets).select(
        sorted_pair[0]["member"].alias("item_a"),
        sorted_pair[1]["member"].alias("item_b"),
        F.col("shared").alias("buyers_both"),
        sorted_pair[0]["baskets"].alias("buyers_a"),
        sorted_pair[1]["baskets"].alias("buyers_b"),
    )
    buyers_both = F.col("buyers_both").cast("double")
    buyers_a = F.col("buyers_a").cast("double")
    return pairs.withColumn(
        "lift", buyers_both * total_buyers / (buyers_a * F.col("buyers_b"))
    )


def count_item_transitions(views: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count, as ``weight``, a user's consecutive views from item ``source`` to a different ``target`` within ``gap``."""
    timeline = Timeline.of(views, ["user_id"]).preceding(
        previous=nearest_non_null(F.struct("item_id", "ts"))
    )
    is_transition = (F.col("previous.item_id") != F.col("item_id")) & (
        micros_between("previous.ts", "ts") <= to_micros(gap)
    )
    return (
        timeline.rows.filter(is_transition)
        .groupBy(
            F.col("previous.item_id").alias("source"), F.col("item_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )


def compute_item_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each viewed item, using ``count_item_transitions`` as the edges."""
    views = filter_valid_views(events).filter(all_not_null("item_id"))
    items = views.select(F.col("item_id").alias("node")).distinct()
    return page_rank(
        items, count_item_transitions(views), iterations, damping
    ).withColumnRenamed("node", "item_id")
