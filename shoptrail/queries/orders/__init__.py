"""Queries for order status, payments and receipt reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import orders as jobs
from shoptrail.jobs.replay import replay, run_batch
from shoptrail.jobs.run import OnMalformed
from shoptrail.jobs.upkeep import merge_order_status
from shoptrail.plans import orders as plans
from shoptrail.plans import payments
from shoptrail.sources.formats import ORDER, RECEIPT
from shoptrail.sources.shop_logs import FEED_LINES, ORDER_LOG, RECEIPT_LOG


def order_timeout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each create event in the raw order feed as paid within 15 seconds or timed out."""
    return run_batch(spark, jobs.order_timeouts, FEED_LINES.source(folder)).result(
        "paid", "timeouts"
    )


def order_timeout_unkeyed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the 15-second timeout, matching payments from any order so that timeouts indicate payment gaps."""
    return run_batch(
        spark, jobs.order_timeouts, FEED_LINES.source(folder), any_order=True
    ).result("paid", "timeouts")


def order_pay_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify raw feed orders as paid within 15 minutes, paid late, timed out or paid without a create event."""
    return run_batch(spark, jobs.order_pay_status, FEED_LINES.source(folder)).result(
        "paid", "exceptions"
    )


def tx_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join payments to receipts in the raw feeds with a five-second tolerance."""
    raw_source = FEED_LINES.source(folder)
    return run_batch(spark, jobs.tx_match, raw_source, raw_source).result("matched")


def tx_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the streamed payment and receipt feeds, returning matches and unmatched rows from both sides."""
    raw_source = FEED_LINES.source(folder)
    run = replay(spark, jobs.tx_reconcile, (raw_source, ORDER), (raw_source, RECEIPT))
    return run.result("matched", "unmatched_pays", "unmatched_receipts")


def stream_order_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each create event in the streamed order history as paid within 15 seconds or timed out."""
    return replay(spark, jobs.order_timeouts, (ORDER_LOG.source(folder), ORDER)).result(
        "paid", "timeouts"
    )


def stream_order_timeouts_unkeyed(spark: SparkSession, folder: str) -> DataFrame:
    """Detect payment gaps in the streamed order history by matching any payment to all pending create events."""
    run = replay(
        spark, jobs.order_timeouts, (ORDER_LOG.source(folder), ORDER), any_order=True
    )
    return run.result("paid", "timeouts")


def stream_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order history and return the table of current order statuses."""
    return replay(
        spark, jobs.track_order_status, (ORDER_LOG.source(folder), ORDER)
    ).result("statuses")


def stream_order_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each order in the streamed history as paid or timed out once its deadline passes."""
    return replay(spark, jobs.order_verdicts, (ORDER_LOG.source(folder), ORDER)).result(
        "verdicts"
    )


def stream_tx_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join payments to their receipts, replaying both histories as streams."""
    inputs = (ORDER_LOG.source(folder), ORDER), (RECEIPT_LOG.source(folder), RECEIPT)
    return replay(spark, jobs.tx_match, *inputs).result("matched")


def stream_tx_reconcile_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the streamed order and receipt histories, matching each receipt to at most one payment."""
    inputs = (ORDER_LOG.source(folder), ORDER), (RECEIPT_LOG.source(folder), RECEIPT)
    return replay(spark, jobs.tx_reconcile_one_to_one, *inputs).result(
        "matched", "unmatched_pays", "unmatched_receipts"
    )


def order_status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order status table from the history, then upsert changes from the raw order feed."""
    raw_source = FEED_LINES.source(folder)
    history_source = ORDER_LOG.source(folder)
    run = run_batch(
        spark,
        merge_order_status,
        raw_source,
        history=history_source,
        on_malformed=OnMalformed.QUARANTINE,
    )
    return run.result("statuses")


def order_deadline_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each order as paid or timed out at its 15-minute deadline (batch version of ``order_verdicts``)."""
    return plans.compute_deadline_verdicts(ORDER_LOG.read(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary."""
    return plans.count_open_orders(ORDER_LOG.read(spark, folder))


def pay_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily quantiles of the order-to-payment delay to help tune the timeout."""
    return plans.pay_delay_quantiles(ORDER_LOG.read(spark, folder))


def payment_pauses(spark: SparkSession, folder: str) -> DataFrame:
    """Find each day's ten longest gaps between payments and the orders created during them."""
    return plans.find_payment_gaps(ORDER_LOG.read(spark, folder))


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders paid by multiple transactions and transactions shared by multiple orders."""
    return payments.find_duplicate_payments(ORDER_LOG.read(spark, folder))


def unmatched_pays(spark: SparkSession, folder: str) -> DataFrame:
    """Find historical payments with no matching receipt within the time tolerance."""
    return payments.unmatched_pays(*_read_order_and_receipt_logs(spark, folder))


def unmatched_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Find historical receipts with no matching payment within the time tolerance."""
    return payments.unmatched_receipts(*_read_order_and_receipt_logs(spark, folder))


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's lifecycle from creation through payment to receipt."""
    return payments.build_order_settlement(*_read_order_and_receipt_logs(spark, folder))


def reconciliation_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Count receipts per day and payment channel that are within tolerance, outside it or missing a payment."""
    return payments.reconcile_by_channel(*_read_order_and_receipt_logs(spark, folder))


def tolerance_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's receipt match rate across several time tolerances."""
    return payments.compare_tolerances(*_read_order_and_receipt_logs(spark, folder))


def tx_reconcile_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile payments and receipts, matching each receipt to at most one payment."""
    return payments.reconcile_one_to_one(*_read_order_and_receipt_logs(spark, folder))


def refund_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund to its transaction's payment to detect unmatched and repeated refunds."""
    return payments.reconcile_refunds(*_read_order_and_receipt_logs(spark, folder))


def _read_order_and_receipt_logs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return ORDER_LOG.read(spark, folder), RECEIPT_LOG.read(spark, folder)
