"""Reconcile payments against payment provider receipts.

A payment is any order event with a transaction ID. It matches a receipt that has the same ``tx_id``
and a timestamp within the tolerance in either direction.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_non_empty, is_pay, all_not_null
from shoptrail.functions.timestamps import SECOND, to_micros, micros_between, utc_day
from shoptrail.operators.matching import match_in_order
from shoptrail.operators.ranking import first_n
from shoptrail.operators.skew import Salting
from shoptrail.operators.temporal_joins import asof_join, interval_join
from shoptrail.operators.timeline import (
    Timeline,
    cumulative_max,
    cumulative_min,
    nearest_non_null,
)
from shoptrail.plans.orders import (
    PAY_DEADLINE,
    aggregate_earliest_times,
    build_pay_status_column,
)
from shoptrail.storage import materialize

MATCH_TOLERANCE = 5 * SECOND
CANDIDATE_TOLERANCES = tuple(
    seconds * SECOND for seconds in (1, 2, 5, 10, 30, 60, 300, 3600)
)

_PAY_COLUMN_MAP = {"pay_seq": "seq", "order_id": "order_id", "pay_ts": "ts"}
_RECEIPT_COLUMN_MAP = {
    "receipt_seq": "seq",
    "pay_channel": "pay_channel",
    "receipt_ts": "ts",
}
_DETAIL_COLUMNS = ["tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts"]


def filter_payments(order_events: DataFrame) -> DataFrame:
    return order_events.filter(is_non_empty("tx_id"))


def match_payments_to_receipts(
    order_events: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return all matching payment-receipt pairs. Supports batch inputs or two watermarked streams."""
    payment_side = _side(filter_payments(order_events), _PAY_COLUMN_MAP)
    receipt_side = _side(receipts.filter(is_non_empty("tx_id")), _RECEIPT_COLUMN_MAP)
    pairs = interval_join(
        payment_side,
        receipt_side,
        "tx_id",
        "pay_ts",
        "receipt_ts",
        -tolerance,
        tolerance,
    )
    return pairs.select("pay_seq", "receipt_seq", *_DETAIL_COLUMNS)


def build_ledger(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts into a ledger with an ``is_receipt`` flag. Supports batch and streaming."""
    payments = filter_payments(order_events).withColumn("is_receipt", F.lit(False))
    return payments.unionByName(
        receipts.withColumn("is_receipt", F.lit(True)), allowMissingColumns=True
    )


def ledger_pairs(
    entries: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Apply ``match_payments_to_receipts`` to the output of ``build_ledger``."""
    return match_payments_to_receipts(
        entries.filter(~F.col("is_receipt")), entries.filter("is_receipt"), tolerance
    )


def reconcile(entries: DataFrame, tolerance: timedelta = MATCH_TOLERANCE) -> DataFrame:
    """Reconcile ledger entries into ``matched`` pairs, ``unmatched_pay`` rows and ``unmatched_receipt`` rows."""
    is_receipt = F.col("is_receipt")
    is_matchable = is_non_empty("tx_id") & all_not_null("ts")

    def split_ledger(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return _side(df.filter(~is_receipt), _PAY_COLUMN_MAP), _side(
            df.filter(is_receipt), _RECEIPT_COLUMN_MAP
        )

    payments, receipts = split_ledger(entries.filter(is_matchable))
    joined = interval_join(
        payments,
        receipts,
        "tx_id",
        "pay_ts",
        "receipt_ts",
        -tolerance,
        tolerance,
        keep_unmatched=True,
    )
    unmatchable = DataFrame.unionByName(
        *split_ledger(entries.filter(~is_matchable)), allowMissingColumns=True
    )
    return _add_match_status(joined.unionByName(unmatchable))


def unmatched_pays(
    order_events: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return payments with no matching receipt, including those with a null timestamp."""
    unmatched = _filter_unmatched(
        build_ledger(order_events, receipts), tolerance
    ).filter(~F.col("is_receipt"))
    return unmatched.select(
        "seq", "order_id", "event_type", "tx_id", F.col("ts").alias("pay_ts")
    )


def unmatched_receipts(
    order_events: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return receipts with no matching payment, including those missing a timestamp or transaction ID."""
    unmatched = _filter_unmatched(
        build_ledger(order_events, receipts), tolerance
    ).filter("is_receipt")
    return unmatched.select(
        "seq", "tx_id", "pay_channel", F.col("ts").alias("receipt_ts")
    )


def reconcile_by_channel(
    order_events: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Count receipts per day and channel by whether their payment is ``on_time``, ``off_time`` or missing."""
    gap = F.col("gap")
    return (
        _compute_receipt_gaps(order_events, receipts)
        .groupBy(utc_day("ts").alias("day"), "pay_channel")
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(gap <= to_micros(tolerance)).alias("on_time"),
            F.count_if(gap > to_micros(tolerance)).alias("off_time"),
            F.count_if(gap.isNull()).alias("no_payment"),
        )
        .withColumn("match_rate", F.col("on_time") / F.col("receipts"))
    )


def compare_tolerances(
    order_events: DataFrame,
    receipts: DataFrame,
    tolerances: Sequence[timedelta] = CANDIDATE_TOLERANCES,
) -> DataFrame:
    """Count the receipts that would match per channel and candidate tolerance."""
    match_counts = (
        F.struct(
            F.lit(tolerance / SECOND).alias("tolerance_seconds"),
            F.count_if(F.col("gap") <= to_micros(tolerance)).alias("matched"),
        )
        for tolerance in tolerances
    )
    return (
        _compute_receipt_gaps(order_events, receipts)
        .groupBy("pay_channel")
        .agg(F.count("*").alias("receipts"), F.array(*match_counts).alias("outcomes"))
        .select("pay_channel", F.inline("outcomes"), "receipts")
        .withColumn("match_rate", F.col("matched") / F.col("receipts"))
    )


def reconcile_one_to_one(
    order_events: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Match each payment to the first available matching receipt (FIFO), leaving duplicates unmatched."""
    return reconcile_entries_fifo(build_ledger(order_events, receipts), tolerance).drop(
        "order_id", "pay_channel"
    )


def reconcile_entries_fifo(
    entries: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Like ``reconcile``, but match one-to-one so that every timestamped entry appears exactly once."""
    timestamped = entries.filter(all_not_null("ts")).select(
        "tx_id", "seq", "ts", "order_id", "pay_channel", "is_receipt"
    )
    pairs = match_in_order(
        timestamped.filter(~F.col("is_receipt")),
        timestamped.filter("is_receipt"),
        "tx_id",
        tolerance,
    )
    column_maps = {"claim": _PAY_COLUMN_MAP, "offer": _RECEIPT_COLUMN_MAP}
    columns = (
        F.col(side)[old].alias(new)
        for side, column_map in column_maps.items()
        for new, old in column_map.items()
    )
    return _add_match_status(pairs.select("tx_id", *columns))


def reconcile_refunds(
    order_events: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """As-of join each refund to its transaction's latest pay event, and flag whether that event matched a receipt.

    The first refund of a pay event is ``matched`` and later ones are ``repeated_refund``. A refund with
    no pay event at or before its timestamp is an ``unmatched_refund``.
    """
    is_matchable = is_non_empty("tx_id") & all_not_null("ts")
    payments = _add_counterpart_gap(
        build_ledger(order_events.filter(is_pay()), receipts).filter(is_matchable)
    ).filter(~F.col("is_receipt"))
    has_receipt = F.coalesce(F.col("gap") <= to_micros(tolerance), F.lit(False)).alias(
        "received"
    )
    payments = materialize(
        payments.select(
            "tx_id",
            "ts",
            "seq",
            F.struct("seq", "order_id", "ts", has_receipt).alias("own"),
        )
    )
    refunds = order_events.filter(F.col("event_type") == "refund").select(
        "tx_id", "ts", "seq", "order_id"
    )
    tx_events = (
        refunds.filter(is_matchable)
        .unionByName(payments, allowMissingColumns=True)
        .withColumn("refunds", ~all_not_null("own"))
    )
    timeline = Timeline.of(tx_events, ["tx_id"], ["ts", "refunds", "seq"])
    enriched_refunds = timeline.preceding(
        pay=nearest_non_null(F.col("own")),
        follows_refund=nearest_non_null(F.col("refunds")),
    ).rows.filter("refunds")
    status = F.when(~all_not_null("pay"), "unmatched_refund").when(
        F.col("follows_refund"), "repeated_refund"
    )
    return enriched_refunds.unionByName(
        refunds.filter(~is_matchable), allowMissingColumns=True
    ).select(
        F.col("seq").alias("refund_seq"),
        "order_id",
        "tx_id",
        F.col("ts").alias("refund_ts"),
        status.otherwise("matched").alias("status"),
        *(
            F.col("pay")[name].alias(f"pay_{name}")
            for name in ("seq", "order_id", "ts", "received")
        ),
    )


def build_order_settlement(
    order_events: DataFrame,
    receipts: DataFrame,
    deadline: timedelta = PAY_DEADLINE,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Return each order's payment status and the receipt nearest its first pay event; ties go to the lowest ``seq``."""
    first_pay = F.min(F.when(is_pay(), F.struct("ts", "seq", "tx_id"))).alias("pay")
    orders = materialize(
        aggregate_earliest_times(order_events, first_pay).select(
            "order_id", "create_ts", "pay_ts", "pay.*"
        )
    )
    candidates = first_n(
        receipts.filter(is_non_empty("tx_id") & all_not_null("ts")), ["tx_id", "ts"], 1
    )
    receipt = F.struct("seq", "ts", "pay_channel")
    joined = asof_join(
        orders.filter(is_non_empty("tx_id")),
        candidates,
        ["tx_id"],
        receipt,
        before="earlier",
        after="later",
    )

    def with_gap(receipt_col: str) -> Column:
        gap = F.abs(micros_between("pay_ts", f"{receipt_col}.ts")).alias("gap")
        return F.when(
            all_not_null(receipt_col),
            F.struct(gap, F.col(receipt_col).alias("receipt")),
        )

    nearest = F.least(with_gap("earlier"), with_gap("later"))
    settlement = (
        F.when(F.col("pay_ts").isNull(), "no_payment")
        .when(nearest.isNull(), "no_receipt")
        .when(nearest["gap"] <= to_micros(tolerance), "settled")
        .otherwise("off_time")
    )
    return joined.unionByName(
        orders.filter(~is_non_empty("tx_id")), allowMissingColumns=True
    ).select(
        "order_id",
        build_pay_status_column(deadline),
        settlement.alias("settlement"),
        "create_ts",
        "pay_ts",
        "tx_id",
        nearest["receipt"]["ts"].alias("receipt_ts"),
        nearest["receipt"]["pay_channel"].alias("pay_channel"),
    )


def find_duplicate_payments(order_events: DataFrame) -> DataFrame:
    """Return order-transaction pairs where the order has multiple transactions or the transaction has multiple orders."""
    pairs = materialize(
        filter_payments(order_events)
        .filter(is_pay() & all_not_null("order_id"))
        .groupBy("order_id", "tx_id")
        .agg(F.min("ts").alias("first_pay_ts"))
    )
    with_counts = pairs
    for key, count_col in (("order_id", "txs_of_order"), ("tx_id", "orders_of_tx")):
        duplicate_keys = (
            pairs.groupBy(key)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )
        with_counts = Salting.of(pairs, key).join(with_counts, duplicate_keys, "left")
    return (
        with_counts.filter(all_not_null("txs_of_order") | all_not_null("orders_of_tx"))
        .fillna(1, ["txs_of_order", "orders_of_tx"])
        .select("order_id", "tx_id", "txs_of_order", "orders_of_tx", "first_pay_ts")
    )


def _side(df: DataFrame, column_map: dict[str, str]) -> DataFrame:
    return df.select(
        "tx_id", *(F.col(old).alias(new) for new, old in column_map.items())
    )


def _add_match_status(pairs: DataFrame) -> DataFrame:
    status = F.when(~all_not_null("receipt_seq"), "unmatched_pay").when(
        ~all_not_null("pay_seq"), "unmatched_receipt"
    )
    return pairs.select(
        "pay_seq",
        "receipt_seq",
        status.otherwise("matched").alias("status"),
        *_DETAIL_COLUMNS,
    )


def _add_counterpart_gap(entries: DataFrame) -> DataFrame:
    """Add ``gap``, the microseconds to the nearest entry of the opposite type with the same ``tx_id``, or null if none."""
    is_receipt = F.col("is_receipt")
    pay_time = F.when(~is_receipt, F.col("ts"))
    receipt_time = F.when(is_receipt, F.col("ts"))
    timeline = (
        Timeline.of(
            entries.withColumn("at", F.zeroifnull(F.unix_micros("ts"))),
            ["tx_id"],
            ["at", "is_receipt", "seq"],
        )
        .preceding(
            last_pay=cumulative_max(pay_time), last_receipt=cumulative_max(receipt_time)
        )
        .following(
            next_pay=cumulative_min(pay_time), next_receipt=cumulative_min(receipt_time)
        )
    )

    def gap_to_nearest(entry_type: str) -> Column:
        return F.least(
            micros_between(f"last_{entry_type}", "ts"),
            micros_between("ts", f"next_{entry_type}"),
        )

    gap = F.when(is_receipt, gap_to_nearest("pay")).otherwise(gap_to_nearest("receipt"))
    return timeline.rows.select(*entries.columns, gap.alias("gap"))


def _compute_receipt_gaps(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    return _add_counterpart_gap(
        build_ledger(order_events, receipts).filter(all_not_null("ts"))
    ).filter("is_receipt")


def _filter_unmatched(entries: DataFrame, tolerance: timedelta) -> DataFrame:
    return _add_counterpart_gap(entries).filter(
        F.col("gap").isNull() | (F.col("gap") > to_micros(tolerance))
    )
