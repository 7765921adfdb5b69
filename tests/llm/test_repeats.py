import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.repeats import DuplicateSubstringRemover
from shoptrail.llm.suffix_sort import sort_suffixes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def brute_force_repeats(texts, min_length=50):
    """Remove substrings seen in earlier texts and return ``(doc_id, n_bytes, spans, kept_bytes)`` for each text."""
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def cut(remover, df):
    rows = remover.cut_bytes(df).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"b", b"\x00", b"\xff", b"ab" * 12, b"a" * 30, b"abcdefghij" * 3]
        ),
        max_size=40,
    ),
    st.integers(8, 70),
    st.integers(1, 3),
)
def test_suffix_array_is_sorted_and_flags_long_common_prefixes(parts, depth, n_groups):
    data = b"".join(parts) + b"z" * depth
    starts = np.arange(len(data) - depth + 1)
    suffixes, is_repeat = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % n_groups, depth
    )
    keys = [(start % n_groups, data[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(starts)
    assert keys == sorted(keys)
    assert list(is_repeat) == [
        key == prev_key for prev_key, key in zip([None, *keys], keys)
    ]


@pytest.mark.parametrize(
    "remover",
    [
        DuplicateSubstringRemover(),
        DuplicateSubstringRemover(hot_windows=1),
        DuplicateSubstringRemover(hot_windows=150),
        DuplicateSubstringRemover(min_length=9),
    ],
)
def test_removal_matches_brute_force_regardless_of_hot_anchor_threshold(spark, remover):
    rng = random.Random(remover.hot_windows)
    passage = generate_text(rng, 70)
    texts = EDGE_CASE_TEXTS * 2
    for _ in range(10):
        original = generate_text(rng, rng.randint(5, 600))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 9))
            for _ in range(rng.randint(1, 12))
        ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 9))} {passage[rng.randrange(99) :]} {generate_text(rng, 3)}"
        for _ in range(300)
    ]
    texts += [
        "".join(rng.choices(["ab" * 9, "é" * 11, "c"], k=rng.randrange(30)))
        for _ in range(40)
    ]
    rng.shuffle(texts)
    assert cut(remover, documents(spark, texts)) == brute_force_repeats(
        texts, remover.min_length
    )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    text = generate_text(random.Random(1), 60)
    first = text[:50]
    second = text[100:150]
    repeated_within_doc = text[200:260]
    texts = [
        f"<{first}>{second[:25]}",
        f"{second[25:]}|{repeated_within_doc}|{repeated_within_doc}",
        f"({first[:49]})",
        f"[{first}]",
        second,
    ]
    assert [
        spans
        for _, _, spans, _ in cut(DuplicateSubstringRemover(), documents(spark, texts))
    ] == [[], [], [], [(1, 51)], []]


@pytest.mark.parametrize(
    "remover", [DuplicateSubstringRemover(), DuplicateSubstringRemover(hot_windows=32)]
)
def test_handles_very_long_and_periodic_texts(spark, remover):
    rng = random.Random(2)
    long_text = generate_text(rng, 80_000)
    texts = [
        long_text,
        "=" * 400_000,
        apply_random_edits(rng, long_text, 200),
        "some words " * 30_000,
        "=" * 300_000 + "!",
    ]
    assert cut(remover, documents(spark, texts)) == brute_force_repeats(texts)


def test_cut_text_returns_valid_utf8_and_preserves_columns(spark):
    shared = generate_text(random.Random(3), 20)
    rows = [
        (1, f"{shared}é."),
        (1, f"{shared}é."),
        (2, f"Hi {shared}è!"),
        (3, None),
        (4, shared),
        (None, shared),
    ]
    input_df = add_conflicting_columns(create_documents_df(spark, rows))
    result_df = DuplicateSubstringRemover().cut_text(input_df)
    assert result_df.columns == input_df.columns
    assert sorted((row.doc_id, row.text, row.spans) for row in result_df.collect()) == [
        (1, f"{shared}é.", "mine"),
        (2, "Hi !", "mine"),
        (3, None, "mine"),
        (4, "", "mine"),
    ]


def test_handles_empty_input(spark):
    assert cut(DuplicateSubstringRemover(), documents(spark, [])) == []
