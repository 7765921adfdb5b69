"""Jobs that incrementally update stored tables. Each is idempotent and safe to rerun after an interruption."""

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import HOUR, shift_timestamp, utc_day
from shoptrail.jobs.run import Run
from shoptrail.operators.increments import split_at_boundaries, compute_split_boundaries
from shoptrail.plans import orders, traffic
from shoptrail.plans.history import (
    renumber_sequence,
    compute_daily_stats,
    merge_report,
    find_new_events,
)
from shoptrail.plans.orders import PAY_DEADLINE
from shoptrail.sources.formats import BEHAVIOR, ORDER
from shoptrail.sources.readers import Source


def merge_behavior(run: Run, landed: Source, *, history: Source | None = None) -> None:
    """Append landed events not already in the ``history`` table, and write daily row counts to ``merge_report``.

    The table is initialized from the typed ``history`` source and partitioned by day. Only the partitions
    of the landed events are compared, and a merge appends files without rewriting existing ones.
    """
    run.require(streaming=False)
    events = run.read(landed, BEHAVIOR, reread=True, is_delivery=True).withColumn(
        "day", utc_day("ts")
    )
    table = run.table("history", partition_by=["day"])
    table.declare(events.schema)
    if history is not None and not table.is_written():
        table.replace(run.read(history, BEHAVIOR).withColumn("day", utc_day("ts")))

    existing_events = table.read()
    daily_stats = run.keep(compute_daily_stats(existing_events))
    new_events = run.keep(
        find_new_events(
            events,
            existing_events.filter(_build_partition_filter(F.unix_date("day"), events)),
        )
    )
    if not new_events.isEmpty():
        new_events = table.add(
            renumber_sequence(
                new_events, daily_stats.agg(F.max("last_seq")).first()[0] or 0
            )
        )
    run.save("merge_report", merge_report(daily_stats, new_events))


def merge_order_status(
    run: Run,
    landed: Source,
    *,
    history: Source | None = None,
    deadline: timedelta = PAY_DEADLINE,
) -> None:
    """Upsert new and changed orders from the landed events into ``statuses``, which is initialized from ``history``.

    ``previous_status`` is an order's status before the last merge that changed it.
    """
    run.require(streaming=False)
    events = run.read(landed, ORDER, is_delivery=True)
    table = run.table("statuses", key=["order_id"])
    if not table.is_written():
        historical_events = (
            events.limit(0)
            if history is None
            else run.read(history, ORDER, is_delivery=True)
        )
        columns = (
            "order_id",
            "status",
            F.col("status").alias("previous_status"),
            "create_ts",
            "pay_ts",
        )
        table.replace(
            orders.compute_order_status(historical_events, deadline).select(*columns)
        )
    updates_df = run.keep(orders.compute_status_updates(table.read(), events, deadline))
    if not updates_df.isEmpty():
        table.add(updates_df)


def upsert_hourly_traffic(
    run: Run, source: Source, *, name: str, increments: int = 1
) -> None:
    """Upsert hourly views, visitors, purchases and buyers from a batch of behavior events into ``hourly``.

    ``name`` is the batch's idempotency key, so it is applied only once. A large batch can be split into
    ``increments`` in arrival order; an interrupted run resumes after the last completed increment.
    """
    run.require(streaming=False)
    events = run.read(source, BEHAVIOR, reread=increments > 1, is_delivery=True)
    boundaries_file = run.state(f"borders-{name}")
    if not boundaries_file.exists():
        boundaries_file.write_text(
            json.dumps(compute_split_boundaries(events, "seq", increments))
        )
    for index, increment in enumerate(
        split_at_boundaries(events, "seq", json.loads(boundaries_file.read_text())),
        start=1,
    ):
        _apply_traffic_increment(run, increment, f"{name}-{index}")


def _apply_traffic_increment(run: Run, increment: DataFrame, tag: str) -> None:
    """Append to ``activity`` and recompute the affected hours from it, since distinct user counts are not additive."""
    activity_table = run.table("activity", partition_by=["day"])
    hourly_table = run.table("hourly", key=["window_end"])
    if tag in hourly_table.tags():
        return
    day = utc_day(shift_timestamp("window_end", -HOUR))
    new_activity = activity_table.add(
        traffic.aggregate_hourly_activity(increment).withColumn("day", day), tag
    )
    is_affected = _build_partition_filter(
        F.unix_date("day"), new_activity
    ) & _build_partition_filter(F.unix_seconds("window_end"), new_activity)
    hourly_table.add(
        traffic.compute_hourly_totals(activity_table.read().filter(is_affected)), tag
    )


def _build_partition_filter(period: Column, df: DataFrame) -> Column:
    """Build a filter for the days or hours present in ``df``, using literal values to enable partition pruning."""
    values = [value for (value,) in df.select(period).distinct().collect()]
    predicate = period.isin([value for value in values if value is not None])
    return predicate | period.isNull() if None in values else predicate
