"""Detect attacks and fraud by correlating activity across accounts, IP addresses and logs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    is_non_empty,
    is_failure,
    is_purchase,
    is_success,
    is_view,
    all_not_null,
)
from shoptrail.functions.timestamps import DAY
from shoptrail.operators.graphs import connected_components, find_nearest_seeds
from shoptrail.operators.ranking import first_n
from shoptrail.operators.skew import salted_join
from shoptrail.operators.temporal_joins import count_following
from shoptrail.operators.timeline import Timeline, cumulative_max, cumulative_count
from shoptrail.operators.windows import SlidingWindows
from shoptrail.plans.ads import count_daily_excess_clicks
from shoptrail.plans.logins import (
    MIN_BURST_FAILURES,
    FAILURE_WINDOW,
    filter_valid_attempts,
    consecutive_failures,
)
from shoptrail.plans.traffic import HOUR_SLIDING_WINDOWS
from shoptrail.storage import materialize


def detect_ip_spraying(
    logins: DataFrame,
    min_users: int = 10,
    windows: SlidingWindows = HOUR_SLIDING_WINDOWS,
) -> DataFrame:
    """Return IPs with failed logins on at least ``min_users`` distinct accounts within a window."""
    runs = windows.runs_with_distinct(
        filter_valid_attempts(logins).filter(is_non_empty("ip")),
        ["ip"],
        {"fails": is_failure(), "successes": is_success()},
        "failed_users",
        F.when(is_failure(), F.col("user_id")),
    )
    flagged_windows = windows.expand(runs.filter(F.col("failed_users") >= min_users))
    return flagged_windows.select(
        "window_end", "ip", "failed_users", "fails", "successes"
    )


def detect_account_takeovers(
    logins: DataFrame,
    events: DataFrame,
    min_fails: int = MIN_BURST_FAILURES,
    purchase_window: timedelta = DAY,
) -> DataFrame:
    """Return each user's first successful login from an IP if it follows at least ``min_fails`` consecutive failures.

    ``purchases`` counts the account's purchases within ``purchase_window`` after that login.
    """
    cumulative_fails = F.col("fails_so_far")
    successes = (
        Timeline.of(filter_valid_attempts(logins), ["user_id"])
        .preceding(fails_so_far=cumulative_count(is_failure()))
        .preceding(
            fails_before_run=cumulative_max(F.when(~is_failure(), cumulative_fails))
        )
        .rows.filter(is_success() & is_non_empty("ip"))
        .select(
            "seq",
            "user_id",
            "ip",
            "ts",
            (cumulative_fails - F.zeroifnull("fails_before_run")).alias("fails_before"),
        )
    )
    takeovers = (
        first_n(successes, ["user_id", "ip"], 1)
        .filter(F.col("fails_before") >= min_fails)
        .drop("nth")
    )
    purchases = events.filter(is_purchase() & all_not_null("user_id", "ts"))
    return count_following(
        materialize(takeovers), purchases, ["user_id"], purchase_window, "purchases"
    )


def build_risk_profiles(
    logins: DataFrame, clicks: DataFrame, events: DataFrame
) -> DataFrame:
    """Return users with a login warning or blacklist entry, along with their view and purchase counts."""
    warnings = consecutive_failures(logins, FAILURE_WINDOW).select(
        "user_id", F.lit(1).alias("login_warnings")
    )
    blacklist_entries = _find_cap_violations(clicks).select(
        "user_id",
        F.lit(1).alias("blacklist_entries"),
        F.col("excess").alias("dropped_clicks"),
    )
    activity = events.filter(all_not_null("user_id", "ts")).select(
        "user_id",
        is_view().cast("int").alias("views"),
        is_purchase().cast("int").alias("purchases"),
    )
    signals = warnings.unionByName(
        blacklist_entries, allowMissingColumns=True
    ).unionByName(activity, allowMissingColumns=True)
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in signals.drop("user_id").columns
    )
    return (
        signals.groupBy("user_id")
        .agg(*totals)
        .filter(F.col("login_warnings") + F.col("blacklist_entries") > 0)
    )


def detect_attack_rings(logins: DataFrame) -> DataFrame:
    """Group users with failed logins into rings: connected components over the IPs those failures share.

    Users are linked to each IP's minimum user ID rather than pairwise, so a high-traffic IP adds
    only one edge per user.
    """
    failures = materialize(_get_user_ip_pairs(logins.filter(is_failure())))
    min_user_per_ip = failures.groupBy("ip").agg(F.min("user_id").alias("low"))
    edges = (
        salted_join(failures, min_user_per_ip, "ip")
        .select(F.col("user_id").alias("high"), "low")
        .filter("high > low")
    )

    # Attribute each IP to its minimum user ID so that it is counted only once.
    ip_counts = failures.select("user_id", F.lit(0).alias("ips")).union(
        min_user_per_ip.select("low", F.lit(1))
    )
    members = materialize(
        ip_counts.groupBy("user_id")
        .agg(F.sum("ips").alias("ips"))
        .join(connected_components(edges), F.col("user_id") == F.col("node"), "left")
        .select("user_id", F.coalesce("root", "user_id").alias("ring_id"), "ips")
    )
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_users"), F.sum("ips").alias("ring_ips")
    )
    return salted_join(members, rings, "ring_id").select(
        "user_id", "ring_id", "ring_users", "ring_ips"
    )


def find_blacklist_neighbours(
    clicks: DataFrame, logins: DataFrame, max_hops: int = 4
) -> DataFrame:
    """Return users within ``max_hops`` shared-IP hops of a blacklisted user, along with the nearest such user."""
    blacklisted = (
        _find_cap_violations(clicks).select(F.col("user_id").alias("node")).distinct()
    )
    reachable = find_nearest_seeds(
        _get_user_ip_pairs(logins).toDF("node", "group"), blacklisted, max_hops
    )
    return reachable.toDF("user_id", "hops", "source_user_id")


def _get_user_ip_pairs(logins: DataFrame) -> DataFrame:
    return (
        logins.filter(all_not_null("user_id") & is_non_empty("ip"))
        .select("user_id", "ip")
        .distinct()
    )


def _find_cap_violations(clicks: DataFrame) -> DataFrame:
    return count_daily_excess_clicks(clicks).filter(F.col("excess") > 0)
