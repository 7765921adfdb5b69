"""Site-wide reports: page flow and hourly metrics."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_view
from shoptrail.functions.timestamps import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    tumbling_window_end,
)
from shoptrail.operators.skew import salted_join
from shoptrail.operators.timeline import Timeline, nearest_non_null
from shoptrail.plans.logins import FAILURE_WINDOW, consecutive_failures
from shoptrail.plans.orders import SHORT_PAY_DEADLINE, order_timeouts
from shoptrail.storage import materialize

VISIT_GAP = 30 * MINUTE
STATIC_PREFIX = "/static/"

# Sentinel for session entries and exits. Real URLs are never empty.
_OFFSITE_URL = ""


def compute_page_flow(
    hits: DataFrame, gap: timedelta = VISIT_GAP, static_prefix: str = STATIC_PREFIX
) -> DataFrame:
    """Count transitions (``moves``) from ``from_url`` to ``to_url``, and their ``share`` of the ``from_url`` total.

    A session is a sequence of requests from one IP and user name with no inactivity longer than ``gap``. Its entry
    has a null ``from_url`` and its exit has a null ``to_url``.
    """
    page_hits = hits.filter(~F.col("url").startswith(static_prefix)).drop("method")
    timeline = Timeline.of(page_hits, ["ip", "user_name"]).preceding(
        previous=nearest_non_null(F.struct("url", "ts"))
    )
    from_url = F.when(
        micros_between("previous.ts", "ts") <= to_micros(gap), F.col("previous.url")
    ).otherwise(_OFFSITE_URL)
    inbound = materialize(
        timeline.rows.groupBy(from_url, "url")
        .count()
        .toDF("from_url", "to_url", "moves")
    )

    # A page's exit count is its inbound transitions minus its outbound transitions.
    signed_counts = inbound.select("to_url", "moves").union(
        inbound.select("from_url", -F.col("moves"))
    )
    exits = (
        signed_counts.groupBy("to_url")
        .agg(F.sum("moves").alias("moves"))
        .filter(F.col("moves") > 0)
    )
    transitions = materialize(
        inbound.union(exits.select("to_url", F.lit(_OFFSITE_URL), "moves"))
    )
    totals = transitions.groupBy("from_url").agg(F.sum("moves").alias("total"))
    url_columns = (
        F.nullif(F.col(name), F.lit(_OFFSITE_URL)).alias(name)
        for name in ("from_url", "to_url")
    )
    share = F.col("moves") / F.col("total")
    return salted_join(transitions, totals, "from_url").select(
        *url_columns, "moves", share.alias("share")
    )


def build_hourly_report(
    hits: DataFrame,
    behavior: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    failure_window: timedelta = FAILURE_WINDOW,
    pay_deadline: timedelta = SHORT_PAY_DEADLINE,
) -> DataFrame:
    """Count ``hits``, ``pv``, ``uv``, ``login_warnings`` and ``order_timeouts`` for each hour with an event in any log."""
    timeouts = order_timeouts(orders, pay_deadline).filter(F.col("status") == "timeout")
    hour = tumbling_window_end(HOUR)
    views = behavior.filter(is_view())
    metric_inputs = {
        "hits": hits.select(hour),
        "pv": views.select(hour),
        "uv": views.select(hour, "user_id").dropna().distinct(),
        "login_warnings": consecutive_failures(logins, failure_window).select(
            tumbling_window_end(HOUR, "last_fail_ts")
        ),
        "order_timeouts": timeouts.select(tumbling_window_end(HOUR, "create_ts")),
    }
    dfs = [
        df.select("window_end", F.lit(True).alias(name))
        for name, df in metric_inputs.items()
    ]
    dfs += [log.select(hour) for log in (behavior, logins, orders)]
    metric_flags = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    ).dropna(subset="window_end")
    return metric_flags.groupBy("window_end").agg(
        *(F.count(name).alias(name) for name in metric_inputs)
    )
