"""Boundary tests for the login, order, payment and click rules, with hand-computed expected results."""

from datetime import date

import pytest

from shoptrail.functions.timestamps import SECOND
from shoptrail.plans import ads, logins, orders, payments
from shoptrail.sources.formats import AD_CLICK, LOGIN, ORDER, RECEIPT
from tests.rows import create_events_df, collect_sorted_tuples

# One event sequence per user: F3 is a failed login at second 3 and S1 is a successful login at second 1.
LOGIN_CASES = [
    "F0 F1 F2 F3 F4",
    "F0 S1 F2",
    "F0 F1 S2",
    "S0 F2 F3",
    "F0 F2",
    "F0 F100",
    "F0 S0 F0 F0",
]

# One event sequence per order: C is a create event and P is a pay event.
ORDER_CASES = ["C0 P0", "C0 P14", "C0 P15", "C0 P16", "C0", "P0", "P0 C1", "P0 C0"]


@pytest.fixture(scope="module")
def attempts(spark):
    event_types = {"F": "fail", "S": "success"}
    rows = [
        (user_id, "ip", event_types[e[0]], int(e[1:]))
        for user_id, case in enumerate(LOGIN_CASES)
        for e in case.split()
    ]
    return create_events_df(spark, LOGIN, rows)


@pytest.fixture(scope="module")
def order_events(spark):
    event_types = {"C": "create", "P": "pay"}
    rows = [
        (order_id, event_types[e[0]], None, int(e[1:]))
        for order_id, case in enumerate(ORDER_CASES)
        for e in case.split()
    ]
    return create_events_df(spark, ORDER, rows)


def test_detects_login_failure_bursts(attempts):
    actual = collect_sorted_tuples(logins.failure_bursts(attempts).drop("message"))
    assert actual == [(0, 0, 2, 3), (3, 2, 3, 2), (4, 0, 2, 2), (6, 0, 0, 2)]


def test_detects_login_failure_bursts_without_reset(attempts):
    assert collect_sorted_tuples(
        logins.bursts_without_reset(attempts), "user_id", "ts"
    ) == [(0, 0), (1, 0), (2, 0), (4, 0), (6, 0)]


def test_compares_all_four_login_rules(attempts):
    assert collect_sorted_tuples(logins.compare_rules(attempts)) == [
        (0, 5, 1, 1, 4, 4),
        (1, 2, 0, 1, 0, 0),
        (2, 2, 0, 1, 1, 1),
        (3, 2, 1, 0, 1, 1),
        (4, 2, 1, 1, 1, 0),
        (5, 2, 0, 0, 1, 0),
        (6, 3, 1, 1, 1, 1),
    ]


def test_order_times_out_when_paid_exactly_at_limit(order_events):
    actual = collect_sorted_tuples(
        orders.order_timeouts(order_events), "order_id", "status", "pay_ts"
    )
    assert actual == [
        (0, "paid", 0),
        (1, "paid", 14),
        *((order_id, "timeout", None) for order_id in (2, 3, 4, 6, 7)),
    ]


def test_any_order_mode_matches_one_payment_to_all_pending_orders(spark):
    events = create_events_df(
        spark,
        ORDER,
        [(1, "create", None, 0), (2, "create", None, 1), (2, "pay", "t", 2)],
    )
    assert collect_sorted_tuples(orders.order_timeouts(events, any_order=True)) == [
        (0, 2, "paid", 0, 2),
        (1, 2, "paid", 1, 2),
    ]


def test_order_status(order_events):
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            orders.compute_order_status(order_events, 15 * SECOND), "order_id", "status"
        )
    ]
    assert statuses == [
        "paid",
        "paid",
        "paid_late",
        "paid_late",
        "timeout",
        *["pay_without_create"] * 2,
        "paid",
    ]


def test_deadline_verdict_is_paid_when_paid_exactly_at_deadline(order_events):
    actual = collect_sorted_tuples(
        orders.compute_deadline_verdicts(order_events, 15 * SECOND)
    )
    assert actual == [
        (0, "paid", 15),
        (1, "paid", 15),
        (2, "paid", 15),
        (3, "timeout", 15),
        (4, "timeout", 15),
    ]


def test_receipts_match_within_five_second_tolerance(spark):
    order_events_df = create_events_df(
        spark, ORDER, [(1, "refund", tx_id, 10) for tx_id in ("a", "b", "c", "d", "")]
    )
    receipt_times = {"a": 4, "b": 5, "c": 15, "d": 16, "": 10}
    receipts_df = create_events_df(
        spark, RECEIPT, [(tx_id, "card", ts) for tx_id, ts in receipt_times.items()]
    )
    assert collect_sorted_tuples(
        payments.reconcile(payments.build_ledger(order_events_df, receipts_df)),
        "tx_id",
        "status",
    ) == [
        ("", "unmatched_receipt"),
        ("a", "unmatched_pay"),
        ("a", "unmatched_receipt"),
        ("b", "matched"),
        ("c", "matched"),
        ("d", "unmatched_pay"),
        ("d", "unmatched_receipt"),
    ]


def test_click_cap_resets_at_midnight_and_flags_once(spark):
    seconds = [86_396, 86_397, 86_398, 86_399, 86_400, 86_401]
    clicks = create_events_df(
        spark,
        AD_CLICK,
        [(1, 2, "p", "c", second) for second in seconds] + [(None, 2, "p", "c", 0)] * 3,
    )
    allowed_clicks = ads.apply_click_cap(clicks, cap=2)
    assert [seq for (seq,) in collect_sorted_tuples(allowed_clicks, "seq")] == [
        0,
        1,
        4,
        5,
        6,
        7,
        8,
    ]
    assert collect_sorted_tuples(
        ads.apply_click_cap(allowed_clicks, cap=2)
    ) == collect_sorted_tuples(allowed_clicks)
    assert collect_sorted_tuples(
        ads.build_blacklist(clicks, cap=2), "day", "flagged_ts"
    ) == [(date(2024, 1, 1), 86_398)]
