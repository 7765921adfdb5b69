"""Jobs that monitor order payment deadlines and reconcile payments with receipts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import MILLISECOND, SECOND, shift_timestamp
from shoptrail.jobs.run import Output, Run, Writer
from shoptrail.plans import orders, payments
from shoptrail.plans.orders import PAY_DEADLINE, SHORT_PAY_DEADLINE
from shoptrail.plans.payments import MATCH_TOLERANCE
from shoptrail.sinks.tables import Table
from shoptrail.sources.formats import ORDER, RECEIPT
from shoptrail.sources.readers import Source
from shoptrail.streaming.deadlines import (
    emit_due_orders,
    emit_due_orders_with_ttl,
    schedule_order_steps,
)
from shoptrail.streaming.settling import EventTimeBounds

RECEIPT_WATERMARK_DELAY = 3 * SECOND


def order_timeouts(
    run: Run,
    source: Source,
    *,
    within: timedelta = SHORT_PAY_DEADLINE,
    any_order: bool = False,
    disorder: timedelta = MILLISECOND,
) -> None:
    """Write each create event to ``paid`` if a pay event follows ``within`` the limit, otherwise to ``timeouts``.

    With ``any_order``, a pay event completes the pending create events of all orders.
    """

    def write_outcomes(outcomes: DataFrame, out: Output) -> None:
        out.route(outcomes, paid=_is_paid(), timeouts=~_is_paid())

    events_df = (
        run.read(source, ORDER, disorder, reread=True)
        .filter(orders.is_order_event())
        .drop("tx_id")
    )
    rule = partial(orders.order_timeouts, within=within, any_order=any_order)
    run.emit_rule(
        events_df, rule, EventTimeBounds(ahead=within), "create_ts", write_outcomes
    )


def order_pay_status(
    run: Run, source: Source, *, deadline: timedelta = PAY_DEADLINE
) -> None:
    """Write orders paid on time to ``paid`` and all others to ``exceptions``. Batch mode only."""
    run.require(streaming=False)
    statuses_df = orders.compute_order_status(run.read(source, ORDER), deadline)
    run.emit(
        statuses_df,
        lambda df, out: out.route(df, paid=_is_paid(), exceptions=~_is_paid()),
    )


def track_order_status(
    run: Run,
    source: Source,
    *,
    deadline: timedelta = PAY_DEADLINE,
    disorder: timedelta = MILLISECOND,
    remember: timedelta | None = None,
) -> None:
    """Upsert each order's current status into ``statuses`` once it is paid or its deadline passes.

    Later events update the status, and none are dropped as late. ``exceptions`` records every status
    other than paid that an order has had. ``remember`` is the state TTL: an emitted order that has been
    idle that long is evicted, and any further event is treated as a new order.
    """
    run.require(streaming=True)

    def write_statuses(due_df: DataFrame, out: Output) -> None:
        statuses_df = out.write(
            "statuses", orders.assign_statuses(due_df, deadline), key=["order_id"]
        )
        out.write(
            "exceptions", statuses_df.filter(~_is_paid()), key=["order_id", "status"]
        )

    _emit_due_orders(
        run,
        run.read(source, ORDER, disorder),
        write_statuses,
        deadline,
        revise=True,
        remember=remember,
    )


def order_verdicts(
    run: Run,
    source: Source,
    *,
    deadline: timedelta = PAY_DEADLINE,
    disorder: timedelta = MILLISECOND,
    remember: timedelta | None = None,
) -> None:
    """Write each order to ``verdicts`` as paid or timed out.

    Streaming mode emits the verdict when the deadline passes. Verdicts are final, so events more than ``disorder``
    late are dropped and counted. ``remember`` is the state TTL: a create event arriving that long after its order's
    verdict produces a new verdict.
    """

    def write_verdicts(due_df: DataFrame, out: Output) -> None:
        out.write("verdicts", orders.assign_verdicts(due_df, deadline))

    if run.is_streaming:
        _emit_due_orders(
            run,
            run.read(source, ORDER, disorder),
            write_verdicts,
            deadline,
            revise=False,
            remember=remember,
        )
    else:
        run.save(
            "verdicts",
            orders.compute_deadline_verdicts(run.read(source, ORDER), deadline),
        )


def tx_match(
    run: Run,
    order_source: Source,
    receipt_source: Source,
    *,
    tolerance: timedelta = MATCH_TOLERANCE,
    disorder: timedelta = MILLISECOND,
    receipt_disorder: timedelta = RECEIPT_WATERMARK_DELAY,
    at_once: bool = False,
) -> None:
    """Write every matching payment-receipt pair to ``matched``.

    The watermark delay for receipts is the longer of ``disorder`` and ``receipt_disorder``. Streaming mode emits a
    pair once its time range is finalized. With ``at_once``, a stream-stream join emits it as soon as both sides
    have arrived, but a heavily duplicated transaction then skews the join onto a single task.
    """
    order_events_df = run.read(order_source, ORDER, disorder, reread=True)
    receipts_df = run.read(
        receipt_source, RECEIPT, max(disorder, receipt_disorder), reread=True
    )
    if at_once or not run.is_streaming:
        run.save(
            "matched",
            payments.match_payments_to_receipts(
                order_events_df, receipts_df, tolerance
            ),
        )
        return
    ledger_df = payments.build_ledger(order_events_df.drop("event_type"), receipts_df)
    rule = partial(payments.ledger_pairs, tolerance=tolerance)
    bounds = EventTimeBounds(back=tolerance, ahead=tolerance)
    run.emit_rule(
        ledger_df,
        rule,
        bounds,
        "pay_ts",
        lambda pairs_df, out: out.write("matched", pairs_df),
    )


def tx_reconcile(
    run: Run,
    order_source: Source,
    receipt_source: Source,
    *,
    tolerance: timedelta = MATCH_TOLERANCE,
    disorder: timedelta = MILLISECOND,
    receipt_disorder: timedelta = RECEIPT_WATERMARK_DELAY,
) -> None:
    """Reconcile payments and receipts into ``matched``, ``unmatched_pays`` and ``unmatched_receipts``.

    The watermark delay for receipts is the longer of ``disorder`` and ``receipt_disorder``.
    """
    ledger_df = _read_payment_ledger(
        run, order_source, receipt_source, disorder, receipt_disorder
    )
    rule = partial(payments.reconcile, tolerance=tolerance)
    bounds = EventTimeBounds(back=tolerance, ahead=tolerance)
    run.emit_rule(
        ledger_df, rule, bounds, "coalesce(pay_ts, receipt_ts)", _route_by_status
    )


def tx_reconcile_one_to_one(
    run: Run,
    order_source: Source,
    receipt_source: Source,
    *,
    tolerance: timedelta = MATCH_TOLERANCE,
    disorder: timedelta = MILLISECOND,
    receipt_disorder: timedelta = RECEIPT_WATERMARK_DELAY,
) -> None:
    """Reconcile like ``tx_reconcile``, but match one-to-one, leaving duplicates on either side unmatched."""
    ledger_df = _read_payment_ledger(
        run, order_source, receipt_source, disorder, receipt_disorder
    )
    if not run.is_streaming:
        run.emit(
            payments.reconcile_entries_fifo(ledger_df, tolerance), _route_by_status
        )
        return
    bounds = run.paced(EventTimeBounds(back=tolerance, ahead=tolerance))
    matched_table = run.table("matched")

    def reconcile_batch(finalized_df: DataFrame, out: Output) -> None:
        candidates_df, start, end = bounds.release(finalized_df)
        candidates_df = candidates_df.filter(
            F.col("is_receipt") | ((F.col("ts") >= start) & (F.col("ts") < end))
        )
        if matched_table.is_written():
            # Receipts near the start of the range may already be matched to payments just before it. If this
            # micro-batch is being retried, those matches are in the second-to-last write.
            is_prior_match = (F.col("pay_ts") < start) & (
                F.col("receipt_ts") >= shift_timestamp(start, -tolerance)
            )
            used_receipts_df = (
                matched_table.last_writes(2)
                .filter(is_prior_match)
                .select("receipt_seq", F.lit(True))
                .toDF("seq", "is_receipt")
            )
            candidates_df = candidates_df.join(
                used_receipts_df, used_receipts_df.columns, "left_anti"
            )
        is_final = F.coalesce("pay_ts", shift_timestamp("receipt_ts", tolerance)) < end
        outcomes_df = payments.reconcile_entries_fifo(candidates_df, tolerance).filter(
            is_final
        )
        _route_by_status(outcomes_df, out)
        out.store(matched_table, outcomes_df.filter(F.col("status") == "matched"))

    run.emit(bounds.hold(ledger_df), reconcile_batch)


def _emit_due_orders(
    run: Run,
    events_df: DataFrame,
    writer: Writer,
    deadline: timedelta,
    revise: bool,
    remember: timedelta | None,
) -> None:
    if remember is not None:
        # A streaming aggregation cannot evict idle keys, so a TTL needs a separate implementation.
        run.emit(
            emit_due_orders_with_ttl(events_df, deadline, revise, remember), writer
        )
        return
    steps_df = schedule_order_steps(events_df, deadline, revise)
    steps_table = Table(run.spark, run.state("steps").path)
    steps_table.declare(steps_df.schema)
    run.emit(
        steps_df, lambda batch_df, out: out.store(steps_table, batch_df), "deadlines"
    )
    run.emit(
        emit_due_orders(steps_table.follow(), revise),
        writer,
        output_mode="update",
        stage=1,
    )


def _is_paid() -> Column:
    return F.col("status") == "paid"


def _read_payment_ledger(
    run: Run,
    order_source: Source,
    receipt_source: Source,
    disorder: timedelta,
    receipt_disorder: timedelta,
) -> DataFrame:
    return payments.build_ledger(
        run.read(order_source, ORDER, disorder, reread=True).drop("event_type"),
        run.read(receipt_source, RECEIPT, max(disorder, receipt_disorder), reread=True),
    )


def _route_by_status(outcomes: DataFrame, out: Output) -> None:
    status = F.col("status")
    out.route(
        outcomes,
        matched=status == "matched",
        unmatched_pays=status == "unmatched_pay",
        unmatched_receipts=status == "unmatched_receipt",
    )
