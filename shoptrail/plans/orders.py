"""Order payment timeout analysis. Only ``create`` and ``pay`` events with an order ID and a timestamp are used."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_create, is_pay, all_not_null
from shoptrail.functions.timestamps import (
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_day,
)
from shoptrail.operators.ranking import top_n
from shoptrail.operators.timeline import Timeline, cumulative_count, nearest_non_null

SHORT_PAY_DEADLINE = 15 * SECOND
PAY_DEADLINE = 15 * MINUTE
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def is_order_event() -> Column:
    return all_not_null("order_id", "ts") & (is_create() | is_pay())


def order_timeouts(
    events: DataFrame, within: timedelta = SHORT_PAY_DEADLINE, any_order: bool = False
) -> DataFrame:
    """Label each create event ``paid`` if the order's next payment is less than ``within`` later, else ``timeout``.

    With ``any_order``, the next payment for any order is matched, and paid rows take its ``order_id``.
    Timeouts then indicate periods with no payments at all.
    """
    timeline = Timeline.of(
        events.filter(is_order_event()), [] if any_order else ["order_id"]
    )
    creates = timeline.following(
        pay=nearest_non_null(F.when(is_pay(), F.struct("ts", "order_id")))
    ).rows.filter(is_create())
    is_paid = micros_between("ts", "pay.ts") < to_micros(within)
    return creates.select(
        "seq",
        F.when(is_paid, F.col("pay.order_id"))
        .otherwise(F.col("order_id"))
        .alias("order_id"),
        F.when(is_paid, "paid").otherwise("timeout").alias("status"),
        F.col("ts").alias("create_ts"),
        F.when(is_paid, F.col("pay.ts")).alias("pay_ts"),
    )


def find_payment_gaps(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` longest gaps between payments per start day, with the number of ``creates`` in each gap."""
    cumulative_creates = F.col("creates_so_far")
    payments = (
        Timeline.of(events.filter(is_order_event()), [])
        .preceding(creates_so_far=cumulative_count(is_create()))
        .preceding(
            last_pay=nearest_non_null(
                F.when(is_pay(), F.struct("ts", cumulative_creates))
            )
        )
        .rows.filter(is_pay() & (F.col("last_pay.ts") < F.col("ts")))
    )
    gaps = payments.select(
        utc_day("last_pay.ts").alias("day"),
        F.col("last_pay.ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        (micros_between("last_pay.ts", "ts") / to_micros(SECOND)).alias("seconds"),
        (cumulative_creates - F.col("last_pay.creates_so_far")).alias("creates"),
    )
    return top_n(gaps, ["day"], "seconds", "start_ts", n).select(
        "day", "rnk", *gaps.drop("day").columns
    )


def aggregate_earliest_times(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest ``create_ts`` and ``pay_ts`` per order, plus any ``extra_aggs``."""
    ts = F.col("ts")
    return (
        events.filter(is_order_event())
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_create(), ts)).alias("create_ts"),
            F.min(F.when(is_pay(), ts)).alias("pay_ts"),
            *extra_aggs,
        )
    )


def aggregate_first_events(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Like ``aggregate_earliest_times``, but also add ``pay_came_first``, breaking timestamp ties by ``seq``."""
    sort_key = F.struct("ts", "seq")
    first_create = F.min(F.when(is_create(), sort_key))
    first_pay = F.min(F.when(is_pay(), sort_key))
    return events.groupBy("order_id").agg(
        first_create["ts"].alias("create_ts"),
        first_pay["ts"].alias("pay_ts"),
        F.coalesce(first_pay < first_create, first_create.isNull()).alias(
            "pay_came_first"
        ),
        *extra_aggs,
    )


def build_pay_status_column(deadline: timedelta = PAY_DEADLINE) -> Column:
    """Derive ``status`` from ``create_ts`` and ``pay_ts``. A payment exactly at the deadline is late."""
    return (
        F.when(F.col("pay_ts").isNull(), "timeout")
        .when(
            F.col("create_ts").isNull() | (F.col("create_ts") > F.col("pay_ts")),
            "pay_without_create",
        )
        .when(micros_between("create_ts", "pay_ts") < to_micros(deadline), "paid")
        .otherwise("paid_late")
        .alias("status")
    )


def assign_statuses(orders: DataFrame, deadline: timedelta = PAY_DEADLINE) -> DataFrame:
    """Assign a payment status to each order returned by ``aggregate_earliest_times``."""
    return orders.select(
        "order_id", build_pay_status_column(deadline), "create_ts", "pay_ts"
    )


def compute_order_status(
    events: DataFrame, deadline: timedelta = PAY_DEADLINE
) -> DataFrame:
    """Classify each order as ``paid``, ``paid_late``, ``timeout`` or ``pay_without_create``."""
    return assign_statuses(aggregate_earliest_times(events), deadline)


def compute_status_updates(
    stored: DataFrame, events: DataFrame, deadline: timedelta = PAY_DEADLINE
) -> DataFrame:
    """Return the new or changed orders to upsert into the status table, each with its ``previous_status``."""
    previous = stored.select(
        "order_id", F.struct("status", "create_ts", "pay_ts").alias("before")
    )
    ts_cols = ("create_ts", "pay_ts")
    merged = aggregate_earliest_times(events).join(previous, "order_id", "left")
    merged = merged.withColumns(
        {name: F.least(name, f"before.{name}") for name in ts_cols}
    )
    create_unchanged, pay_unchanged = (
        F.col(name).eqNullSafe(F.col(f"before.{name}")) for name in ts_cols
    )
    return merged.filter(~(create_unchanged & pay_unchanged)).select(
        "order_id",
        build_pay_status_column(deadline),
        F.col("before.status").alias("previous_status"),
        *ts_cols,
    )


def assign_verdicts(orders: DataFrame, deadline: timedelta = PAY_DEADLINE) -> DataFrame:
    """Label each order from ``aggregate_first_events`` as ``paid`` or ``timeout``.

    Orders whose payment came first are excluded. A payment exactly at the deadline is on time.
    """
    deadline_ts = shift_timestamp("create_ts", deadline)
    status = F.when(F.col("pay_ts") <= deadline_ts, "paid").otherwise("timeout")
    created_first = orders.filter(~F.col("pay_came_first"))
    return created_first.select(
        "order_id", status.alias("status"), deadline_ts.alias("deadline_ts")
    )


def compute_deadline_verdicts(
    events: DataFrame, deadline: timedelta = PAY_DEADLINE
) -> DataFrame:
    """Classify each order as ``paid`` or ``timeout`` at its deadline, excluding orders paid before their creation."""
    return assign_verdicts(
        aggregate_first_events(events.filter(is_order_event())), deadline
    )


def count_open_orders(
    events: DataFrame, deadline: timedelta = PAY_DEADLINE
) -> DataFrame:
    """Count orders that are created but neither paid nor expired at each minute boundary, omitting zero counts."""

    def ceil_to_epoch_minute(ts: Column) -> Column:
        return -floor_div(-F.unix_micros(ts), to_micros(MINUTE))

    closed_ts = F.least("pay_ts", shift_timestamp("create_ts", deadline))
    return (
        aggregate_earliest_times(events)
        .groupBy(
            ceil_to_epoch_minute(F.col("create_ts")).alias("first"),
            (ceil_to_epoch_minute(closed_ts) - 1).alias("last"),
        )
        .count()
        .filter(F.col("first") <= F.col("last"))
        .select(F.explode(F.sequence("first", "last")).alias("minute"), "count")
        .groupBy(
            F.timestamp_micros(F.col("minute") * to_micros(MINUTE)).alias("minute_ts")
        )
        .agg(F.sum("count").alias("open_orders"))
    )


def pay_delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate payment delay quantiles in seconds per creation day, with a rank error of at most ``1 / accuracy``."""
    delay = micros_between("create_ts", "pay_ts") / to_micros(SECOND)
    quantiles = F.percentile_approx(delay, list(DELAY_QUANTILES.values()), accuracy)
    quantile_cols = (quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES))
    return (
        aggregate_earliest_times(events)
        .filter(delay >= 0)
        .groupBy(utc_day("create_ts").alias("day"))
        .agg(F.count("*").alias("paid_orders"), *quantile_cols)
    )
