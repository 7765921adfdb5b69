import random

import pytest

from shoptrail.operators import matching
from shoptrail.plans.payments import reconcile_one_to_one
from shoptrail.queries.orders import (
    stream_tx_reconcile_one_to_one,
    tx_reconcile_one_to_one,
)
from shoptrail.sources.formats import ORDER, RECEIPT
from shoptrail.sources.shop_logs import ORDER_LOG, RECEIPT_LOG
from tests.rows import create_events_df, sort_rows, collect_sorted_tuples


def reference_match_receipts(order_events, receipts):
    unmatched_by_tx = {}
    for ts, seq, tx_id in collect_sorted_tuples(
        receipts.dropna(subset="ts"), "ts", "seq", "tx_id"
    ):
        unmatched_by_tx.setdefault(tx_id, []).append((ts, seq))
    rows = []
    for ts, seq, tx_id in collect_sorted_tuples(
        order_events.filter("tx_id <> '' AND ts IS NOT NULL"), "ts", "seq", "tx_id"
    ):
        matched_receipt = next(
            (
                receipt
                for receipt in unmatched_by_tx.get(tx_id, [])
                if abs(receipt[0] - ts) <= 5
            ),
            None,
        )
        if matched_receipt:
            unmatched_by_tx[tx_id].remove(matched_receipt)
            rows.append(
                (seq, matched_receipt[1], "matched", tx_id, ts, matched_receipt[0])
            )
        else:
            rows.append((seq, None, "unmatched_pay", tx_id, ts, None))
    rows += [
        (None, seq, "unmatched_receipt", tx_id, None, ts)
        for tx_id, remaining in unmatched_by_tx.items()
        for ts, seq in remaining
    ]
    return sort_rows(rows)


@pytest.mark.parametrize(
    ("pay_count", "receipt_count", "block"),
    [(500, 500, 4), (900, 300, 64), (300, 900, 8), (5, 0, 64), (0, 5, 64)],
)
def test_blockwise_matching_equals_sequential_reference(
    spark, monkeypatch, pay_count, receipt_count, block
):
    monkeypatch.setattr(matching, "BLOCK", block)
    rng = random.Random(pay_count)

    def random_tx_id():
        return rng.choice(
            [
                "busy",
                "busy",
                "busy",
                "other",
                f"t{rng.randrange(20)}",
                rng.choice(["", None]),
            ]
        )

    def random_ts():
        return rng.choice([None, 100]) if rng.random() < 0.1 else rng.randrange(600)

    pay_events = create_events_df(
        spark,
        ORDER,
        [(1, "pay", random_tx_id(), random_ts()) for _ in range(pay_count)],
    )
    receipts = create_events_df(
        spark,
        RECEIPT,
        [(random_tx_id(), "card", random_ts()) for _ in range(receipt_count)],
    )
    assert collect_sorted_tuples(
        reconcile_one_to_one(pay_events, receipts)
    ) == reference_match_receipts(pay_events, receipts)


@pytest.mark.parametrize(
    "query", [tx_reconcile_one_to_one, stream_tx_reconcile_one_to_one]
)
def test_reconciliation_matches_reference_on_stored_logs(spark, stored_logs, query):
    expected = reference_match_receipts(
        ORDER_LOG.read(spark, stored_logs), RECEIPT_LOG.read(spark, stored_logs)
    )
    assert (
        collect_sorted_tuples(query(spark, stored_logs).drop("order_id", "pay_channel"))
        == expected
    )
