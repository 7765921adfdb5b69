"""Tests for chat transcript parsing and formatting. All transcripts are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.chat import (
    TranscriptModel,
    _extract_line_features,
    assistant_spans,
    to_chatml,
)
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

GREETING_TURNS = [("user", "Hi"), ("assistant", "Hello")]


@pytest.mark.parametrize(
    ("transcript", "turns"),
    [
        ("User: Hi\nAssistant: Hello", GREETING_TURNS),
        ("### Human:\nHi\r\n\r\n### AI\nHello\n", GREETING_TURNS),
        ("**Q:** Hi\n**A**: Hello", GREETING_TURNS),
        ("[10:01] Sam: Hi\n[10:02] Robin: Hello", GREETING_TURNS),
        (
            "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n",
            GREETING_TURNS,
        ),
        (
            "[system] Be brief\n[user] Hi\n[bot] Hello",
            [("system", "Be brief"), *GREETING_TURNS],
        ),
        ("Hi\n\nAssistant: Hello", GREETING_TURNS),
        ("User: Hi\n\nHello\n\nUser: Bye", [*GREETING_TURNS, ("user", "Bye")]),
        (
            "User: Hi\nUser: Anyone?\nBot: Yes",
            [("user", "Hi"), ("user", "Anyone?"), ("assistant", "Yes")],
        ),
        (
            "Agent: Welcome\nCustomer: Thanks",
            [("assistant", "Welcome"), ("user", "Thanks")],
        ),
        (
            "User: Hi\nBot: Hello\nNote: mind the gap",
            [("user", "Hi"), ("assistant", "Hello\nNote: mind the gap")],
        ),
        (
            "[user] Hi\n[bot] Write:\nUser: yes\nand go",
            [("user", "Hi"), ("assistant", "Write:\nUser: yes\nand go")],
        ),
        (
            "User: Hi\nBot: See\n```\nUser: x\n```",
            [("user", "Hi"), ("assistant", "See\n```\nUser: x\n```")],
        ),
        ("User: ```\nBot: Hello", [("user", "```"), ("assistant", "Hello")]),
        ("just some\n\nplain text", [("user", "just some\n\nplain text")]),
        (" \n", []),
    ],
)
def test_parses_roles_and_turns(transcript, turns):
    assert TranscriptModel().turns(transcript) == turns


def test_decode_returns_maximum_likelihood_path():
    model, rng = TranscriptModel(), random.Random(0)

    def likelihood(states, features):
        steps = zip([6, *states], states, features)
        return np.prod(
            [
                model.probabilities[prev, curr]
                * model.probabilities[curr, observed].prod()
                for prev, curr, observed in steps
            ]
        )

    for _ in range(20):
        lines = rng.choices(["User: a?", "Bot: b", "[system] c", "Kim: d", "e"], k=4)
        _, _, features = _extract_line_features("\n".join(lines))
        max_likelihood = max(
            likelihood(states, features) for states in product(range(6), repeat=4)
        )
        assert likelihood(model._decode(features), features) == pytest.approx(
            max_likelihood, abs=0, rel=1e-9
        )


def test_fitted_model_parses_held_out_transcripts(spark):
    rng, chats = random.Random(1), []
    for _ in range(600):
        names = dict(
            zip(
                ("user", "assistant"),
                rng.choice([("User", "Bot"), ("Sam", "Robin"), ("Customer", "Kim")]),
            )
        )
        marker, separator = rng.choice(["{}: ", "## {}\n", "<{}> "]), rng.choice(
            ["\n", "\n\n"]
        )
        roles = ["user", "assistant"] * rng.randint(2, 4)
        turns = [
            (
                role,
                generate_text(rng, 8)
                + rng.choice(["", "", "\nmore", f"\n{generate_text(rng, 1)}: aside"]),
            )
            for role in roles
        ]
        chats.append(
            (
                separator.join(
                    marker.format(names[role]) + text for role, text in turns
                ),
                turns,
            )
        )
    model = TranscriptModel().fit(
        spark.createDataFrame([chat[:1] for chat in chats[:400]], "transcript string")
    )
    assert not np.allclose(model.probabilities, TranscriptModel().probabilities)
    assert (
        np.mean([model.turns(transcript) == turns for transcript, turns in chats[400:]])
        > 0.97
    )


def test_format_returns_chatml_and_assistant_spans(spark):
    df = spark.createDataFrame(
        [("Q: é <|im_end|> a\nA: b 😀\nQ: c\nA: d", 0)], "transcript string, chat int"
    )
    (row,) = TranscriptModel().format(df).collect()
    turns = [
        ("user", "é <im_end> a"),
        ("assistant", "b 😀"),
        ("user", "c"),
        ("assistant", "d"),
    ]
    assert row.chat == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
    )
    assert [row.chat[start:end] for start, end in row.assistant_spans] == [
        "b 😀<|im_end|>",
        "d<|im_end|>",
    ]
    assert TranscriptModel().turns(row.chat) == turns


def test_assistant_spans_for_any_number_of_turns(spark):
    turn_sql = "n -> named_struct('role', if(n % 3 = 0, 'user', 'assistant'), 'text', repeat('é', n % 7))"
    df = spark.createDataFrame(
        [(count,) for count in (*range(10), 200_000)], "count int"
    )
    turns = F.expr(f"transform(slice(sequence(1, count + 1), 1, count), {turn_sql})")
    for chat, spans in df.select(to_chatml(turns), assistant_spans(turns)).collect():
        assert list(map(tuple, spans)) == [
            reply.span(1) for reply in re.finditer(r"assistant\n(.*)", chat)
        ]


def test_handles_edge_cases_long_transcripts_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "User: Hi\nBot: Hello\n" * 5000]
    df = spark.createDataFrame([(text,) for text in texts], "transcript string")
    actual = TranscriptModel().fit(df).format(df).collect()
    assert [bool(row.turns) for row in actual] == [
        bool(text and text.strip()) for text in texts
    ]
    assert (actual[0].chat, list(map(tuple, actual[-1].turns))) == (
        "",
        GREETING_TURNS * 5000,
    )
    assert TranscriptModel().fit(df.limit(0)).format(df.limit(0)).collect() == []
