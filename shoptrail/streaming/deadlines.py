"""Emit orders when their deadline passes, even if they receive no further events.

A Python call takes milliseconds, which is too slow per order, and Spark's built-in aggregations have no timers.
The work is therefore split across two streams. The first buffers events until they are due, with one timer per
hash bucket of orders. The second aggregates the first create and first pay event of each order. Its state is
never evicted, because a pay or a duplicate create event may arrive arbitrarily late.
"""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoptrail.functions.events import is_pay
from shoptrail.functions.timestamps import (
    DAY,
    MILLISECOND,
    to_micros,
    tumbling_window_end,
)
from shoptrail.operators.combine import prune_to_local_top_n
from shoptrail.plans.orders import is_order_event
from shoptrail.session import shuffle_width

BUCKETS_PER_PARTITION = 4

# An event is late once the watermark passes the end of its window, which for this duration is in the year 2243.
_UNBOUNDED_WATERMARK_DELAY = 100_000 * DAY
_TIMESTAMP_COLUMNS = ("create_ts", "pay_ts")
_STEP_COLUMNS = ["order_id", "pays", "at", "seq"]


def schedule_order_steps(
    events: DataFrame, deadline: timedelta, emit_updates: bool
) -> DataFrame:
    """Emit a watermarked stream's pay events immediately, and its create events as ``is_due`` after ``deadline``.

    Late events are dropped and counted. With ``emit_updates``, no event is late and all are emitted immediately.
    A create is then re-emitted as ``is_due`` after the deadline, and a pay once the watermark passes it, since its
    create may still arrive until then. Only events that are not yet due are kept in state.
    """

    def get_earliest_steps(steps: pd.DataFrame) -> pd.DataFrame:
        return steps.sort_values(["at", "seq"]).drop_duplicates(["order_id", "pays"])

    def buffer_until_due(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        chunks = (
            [pa.ipc.deserialize_pandas(state.get[0], use_threads=False)]
            if state.exists
            else []
        )
        for batch in () if state.hasTimedOut else batches:
            new_steps = get_earliest_steps(batch[_STEP_COLUMNS])
            chunks.append(new_steps[~new_steps["pays"] | emit_updates])
            yield new_steps[new_steps["pays"] | emit_updates].assign(is_due=False)
        # An order with both a create and a pay in the buffer is complete and needs no timer.
        pending = get_earliest_steps(
            pd.concat(chunks, ignore_index=True)
        ).drop_duplicates("order_id", keep=False)
        due_ms = (pending["at"] + ~pending["pays"] * to_micros(deadline)) // 1000
        is_due = due_ms < state.getCurrentWatermarkMs()
        if is_due.all():
            state.remove()
        else:
            state.update(
                (
                    pa.ipc.serialize_pandas(
                        pending[~is_due], nthreads=1, preserve_index=False
                    ).to_pybytes(),
                )
            )
            state.setTimeoutTimestamp(max(int(due_ms[~is_due].min()), 1))
        yield pending[is_due].assign(is_due=True)

    # Spark fixes a stream's partition count, but the bucket count may change on restart: any bucket can hold any event.
    num_buckets = BUCKETS_PER_PARTITION * shuffle_width(events.sparkSession)
    seq_type = events.schema["seq"].dataType.simpleString()
    return (
        _build_order_steps(events, emit_updates)
        .withColumn("bundle", F.pmod(F.xxhash64("order_id"), F.lit(num_buckets)))
        .groupBy("bundle")
        .applyInPandasWithState(
            buffer_until_due,
            f"order_id long, pays boolean, at long, seq {seq_type}, is_due boolean",
            "held binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def emit_due_orders(steps: DataFrame, emit_updates: bool) -> DataFrame:
    """Emit each order's ``aggregate_first_events`` row once it is due, given a ``schedule_order_steps`` stream.

    Requires update output mode. The emitted row is final unless ``emit_updates`` is set, in which case an order
    is also emitted when it is paid, and re-emitted immediately whenever an event changes it.
    """

    def get_first_step(condition: Column) -> Column:
        return F.min(F.when(condition, F.struct("at", "seq", "is_due", "read_at")))

    def is_new(step: Column) -> Column:
        return step["read_at"] == F.current_timestamp()

    # In a stream, current_timestamp() is the micro-batch timestamp and stays the same on retry.
    orders = (
        steps.withColumn("read_at", F.current_timestamp())
        .groupBy("order_id")
        .agg(
            get_first_step(~F.col("pays")).alias("create"),
            get_first_step(F.col("pays")).alias("pay"),
            get_first_step(F.col("is_due")).alias("due"),
        )
    )
    create, pay, due = map(F.col, ("create", "pay", "due"))
    should_emit = is_new(due)
    if emit_updates:
        should_emit = F.when(
            create.isNotNull() & pay.isNotNull(), is_new(create) | is_new(pay)
        ).otherwise(should_emit)
    return orders.where(should_emit).select(
        "order_id",
        *(
            F.timestamp_micros(step["at"]).alias(name)
            for name, step in zip(_TIMESTAMP_COLUMNS, (create, pay))
        ),
        F.coalesce(pay < create, create.isNull()).alias("pay_came_first"),
    )


def emit_due_orders_with_ttl(
    events: DataFrame, deadline: timedelta, emit_updates: bool, ttl: timedelta
) -> DataFrame:
    """Combine ``schedule_order_steps`` and ``emit_due_orders`` in one stream, with a timer and Python call per order.

    An order with no pending deadline is evicted from state after being idle for ``ttl``. Any later event
    for it is treated as a new order.
    """

    def update_order_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        create_at, create_seq, pay_at, pay_seq, is_reported = state.getOption or (
            None,
            None,
            None,
            None,
            False,
        )
        previous = [
            None if at is None else (at, seq)
            for at, seq in ((create_at, create_seq), (pay_at, pay_seq))
        ]
        earliest = list(previous)
        for batch in () if state.hasTimedOut else batches:
            for is_payment, *sort_key in zip(
                *(batch[name].tolist() for name in ("pays", "at", "seq"))
            ):
                earliest[is_payment] = min(
                    earliest[is_payment] or tuple(sort_key), tuple(sort_key)
                )
        create, pay = earliest

        # A pay event also waits for the watermark if its create event may still arrive.
        due_at = (
            create[0] + to_micros(deadline)
            if create
            else pay[0] if emit_updates else None
        )
        is_due = due_at is not None and (
            due_at // 1000 < state.getCurrentWatermarkMs()
            or (emit_updates and all(earliest))
        )
        should_emit = emit_updates and earliest != previous if is_reported else is_due
        is_pending = due_at is not None and not (is_reported or should_emit)
        if state.hasTimedOut and not (should_emit or is_pending):
            state.remove()
            return
        state.update(
            (
                *(create or (None, None)),
                *(pay or (None, None)),
                is_reported or should_emit,
            )
        )
        if is_pending:
            state.setTimeoutTimestamp(max(due_at // 1000, 1))
        else:
            idle_since = max(
                1,
                state.getCurrentWatermarkMs(),
                *(step[0] // 1000 for step in earliest if step),
            )
            state.setTimeoutTimestamp(idle_since + ttl // MILLISECOND)
        if should_emit:
            timestamps = {
                name: [str(step[0]) if step else None]
                for name, step in zip(_TIMESTAMP_COLUMNS, earliest)
            }
            pay_came_first = not create or bool(pay and pay < create)
            yield pd.DataFrame(
                {"order_id": key[0], **timestamps, "pay_came_first": pay_came_first}
            )

    seq_type = events.schema["seq"].dataType.simpleString()
    due_orders = (
        _build_order_steps(events, emit_updates)
        .groupBy("order_id")
        .applyInPandasWithState(
            update_order_state,
            # Emit timestamps as strings, since pandas converts integer columns with nulls to floats, losing precision.
            "order_id long, create_ts string, pay_ts string, pay_came_first boolean",
            f"create_at long, create_seq {seq_type}, pay_at long, pay_seq {seq_type}, is_reported boolean",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return due_orders.withColumns(
        {
            name: F.timestamp_micros(F.col(name).cast("long"))
            for name in _TIMESTAMP_COLUMNS
        }
    )


def _build_order_steps(events: DataFrame, emit_updates: bool) -> DataFrame:
    """Select create and pay events with the watermark at which each is late, clamped to the pandas timestamp range."""
    window_end = F.unix_micros(
        tumbling_window_end(_UNBOUNDED_WATERMARK_DELAY if emit_updates else MILLISECOND)
    )
    late_at = F.timestamp_micros(
        F.greatest(
            F.lit(0), F.least(window_end, F.lit(to_micros(_UNBOUNDED_WATERMARK_DELAY)))
        )
    )
    steps = events.where(is_order_event()).select(
        late_at.alias("late_at", metadata=events.schema["ts"].metadata),
        "order_id",
        is_pay().alias("pays"),
        F.unix_micros("ts").alias("at"),
        "seq",
    )
    # Only events that become late at the same watermark can safely be deduplicated against each other.
    return prune_to_local_top_n(
        steps, ["late_at", "order_id", "pays"], order=["at", "seq"]
    )
