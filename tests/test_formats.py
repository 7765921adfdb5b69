"""Tests for parsing raw log lines. All lines, including the malformed ones, are synthetic."""

import json
import random
import re
from dataclasses import replace

import pytest

from shoptrail.plans.quality import count_validation_results, check_feeds
from shoptrail.sinks.messages import (
    to_messages,
    encode_action_messages,
    encode_behavior_lines,
)
from shoptrail.sources.formats import (
    ACCESS,
    ACTION,
    BEHAVIOR,
    CSV_FORMATS,
    TRIM_CHARS,
    RECEIPT,
)
from tests.rows import (
    START_EPOCH_SECOND,
    create_events_df,
    create_df,
    collect_sorted_tuples,
)


def create_lines_df(spark, lines):
    return create_df(spark, "seq long, line string", enumerate(lines))


def get_rejection_reasons(spark, line_format, cases):
    return {
        row.line: row.reason
        for row in line_format.parse(create_lines_df(spark, cases)).collect()
    }


def read_behavior(line):
    fields = [field.strip(TRIM_CHARS) for field in line.split(",")]
    if len(fields) < 5 or not all(
        re.fullmatch("[+-]?[0-9]+", fields[index]) for index in (0, 1, 2, 4)
    ):
        return None
    user_id, item_id, category_id, ts = (int(fields[index]) for index in (0, 1, 2, 4))
    ids_in_range = all(
        -(2**bits) <= value < 2**bits
        for value, bits in ((user_id, 63), (item_id, 63), (category_id, 31))
    )
    return (
        (user_id, item_id, category_id, fields[3] or None, ts - START_EPOCH_SECOND)
        if ids_in_range and 0 <= ts < 4_102_444_800
        else None
    )


def test_csv_decoding_matches_reference_parser(spark):
    edge_cases = [
        "",
        "+",
        "-",
        "+7",
        "-0",
        "007",
        "1.0",
        "1e3",
        "0x1",
        "1_0",
        "1 2",
        "７",
        "7L",
        '"7"',
        "é",
        "4102444800",
    ]
    edge_cases += [
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0)
    ]
    padding = [""] * 40 + [*TRIM_CHARS[::3], " ", "\x7f", "\x85", "\xa0", "　"]
    rng = random.Random(3)

    def random_field():
        return (
            rng.choice(padding)
            + (rng.choice(edge_cases) if rng.random() < 0.2 else "4102444")
            + rng.choice(padding)
        )

    lines = [
        ",".join(random_field() for _ in range(rng.choice([4, 5, 5, 5, 7])))
        for _ in range(4000)
    ]
    expected = [
        (seq, *record) for seq, record in enumerate(map(read_behavior, lines)) if record
    ]
    assert 500 < len(expected) < 3500
    assert (
        collect_sorted_tuples(BEHAVIOR.decode(create_lines_df(spark, lines)))
        == expected
    )


def test_csv_rejection_reasons(spark):
    cases = {
        None: "blank",
        " \t": "blank",
        "tx1;card;5": "bad_shape",
        "tx1,card": "bad_shape",
        ",,": "bad_value",
        "tx1,card,-1": "bad_value",
        "tx1,card,1704067200000": "bad_value",
        ",,0": None,
        "tx1,card,4102444799,extra": None,
    }
    assert get_rejection_reasons(spark, RECEIPT, cases) == cases


def test_action_message_rejection_reasons(spark):
    def make_message(**overrides):
        return json.dumps(
            {
                "userId": 1,
                "itemId": 2,
                "categoryId": 3,
                "behavior": "pv",
                "timestamp": 4,
            }
            | overrides
        )

    valid = make_message()
    well_formed = [
        valid,
        f" {valid}\n",
        make_message(behavior=""),
        make_message(more={"userId": "x"}),
        valid[:-1] + ',"a":1,"a":2}',
    ]
    malformed = [
        valid[:-1],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
        valid + "]}",
        f"[{valid}]",
        "null",
        "7",
        "ping",
    ]
    malformed += [
        valid.replace('"', "'"),
        valid.replace("1", "01"),
        make_message(more=float("nan")),
        valid + ",{}]}",
    ]
    schema_violations = [
        "{}",
        valid.replace("userId", "userid"),
        make_message(categoryId=2**31),
        make_message(timestamp=-1),
    ]
    schema_violations += [
        make_message(userId=value) for value in (None, "1", 1.0, True, [1], 2**63)
    ]
    schema_violations += [
        make_message(behavior=value) for value in (None, 5, False, ["pv"], {"a": 1})
    ]
    cases = (
        dict.fromkeys(well_formed)
        | dict.fromkeys([None, "", " "], "blank")
        | dict.fromkeys(malformed, "bad_shape")
        | dict.fromkeys(schema_violations, "bad_value")
    )
    assert get_rejection_reasons(spark, ACTION, cases) == cases


def test_access_log_rejection_reasons(spark):
    def make_line(timestamp="29/02/2024:23:59:59", url="/"):
        return f"192.0.2.7 - - {timestamp} +0800 GET {url}"

    invalid_timestamps = [
        "29/02/2023:00:00:00",
        "1/02/2024:00:00:00",
        "01/Feb/2024:00:00:00",
        "01/02/2024:24:00:00",
    ]
    invalid_timestamps += [
        "01/02/2024:00:00:60",
        "31/12/1969:23:59:59",
        "01/01/2100:00:00:00",
        "01/02/2024:00:00:00\n",
    ]
    cases = {
        make_line(): None,
        make_line(url="/a HTTP/1.1"): None,
        make_line(url=""): "bad_value",
        make_line()[:-2]: "bad_shape",
    }
    cases |= {make_line(timestamp): "bad_value" for timestamp in invalid_timestamps}
    assert get_rejection_reasons(spark, ACCESS, cases) == cases


def test_access_log_preserves_raw_fields_and_uses_configured_time_zone(spark):
    lines_df = create_lines_df(spark, [" - - 01/01/2024:08:00:03 -0500 GET /A?b=%20"])
    assert collect_sorted_tuples(ACCESS.decode(lines_df)) == [
        (0, "", "-", 8 * 3600 + 3, "GET", "/A?b=%20")
    ]
    assert collect_sorted_tuples(
        replace(ACCESS, time_zone="Asia/Shanghai").decode(lines_df), "ts"
    ) == [(3,)]


def test_strict_parsing_fails_on_malformed_line_even_if_filtered_downstream(spark):
    strict_df = BEHAVIOR.accepted_or_fail(
        BEHAVIOR.parse(create_lines_df(spark, ["1,2,3,pv,4", "x,2,3,cart,4"]))
    )
    with pytest.raises(Exception, match="malformed behavior line at 1: bad_value"):
        strict_df.filter("behavior = 'pv' AND user_id > 0").count()


def test_every_line_is_either_accepted_or_rejected(spark):
    rows = [
        (1, "login", "1,a,fail,5"),
        (2, "login", "1,a"),
        (3, "Login", "1,a,fail,5"),
        (4, "order", None),
    ]
    validation_df = check_feeds(
        "feeds",
        create_df(spark, "seq long, feed string, line string", rows),
        CSV_FORMATS,
    )
    assert collect_sorted_tuples(validation_df, "seq", "reason") == [
        (1, None),
        (2, "bad_shape"),
        (3, "unknown_feed"),
        (4, "blank"),
    ]
    counts = collect_sorted_tuples(
        count_validation_results(validation_df), "feed", "accepted", "rejected"
    )
    assert counts == [("Login", 0, 1), ("login", 1, 1), ("order", 0, 1)]


@pytest.mark.parametrize(
    ("encode", "line_format", "carried", "set_aside"),
    [
        (encode_action_messages, ACTION, ["pv", "", ' a,"b"\\\n\x00 ', "ｐ😀"], [None]),
        (
            encode_behavior_lines,
            BEHAVIOR,
            ["pv", '"q"', "ｐ😀"],
            [None, "a,b", "a\r", "\nb"],
        ),
    ],
)
def test_published_messages_round_trip(spark, encode, line_format, carried, set_aside):
    rows = [
        (2**63 - 1, -(2**63), 7, behavior, 5) for behavior in carried + set_aside
    ] + [(None, 1, 1, "pv", 5)]
    messages_df = to_messages(encode(create_events_df(spark, BEHAVIOR, rows)))
    assert all(
        key is None and "\n" not in payload
        for key, payload in collect_sorted_tuples(messages_df, "key", "payload")
    )
    decoded_df = line_format.accepted_or_fail(
        line_format.parse(messages_df.withColumnRenamed("payload", "line"))
    )
    assert collect_sorted_tuples(decoded_df) == [
        (seq, *row) for seq, row in enumerate(rows[: len(carried)])
    ]
