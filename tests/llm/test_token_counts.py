import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.pieces import read_model
from shoptrail.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from shoptrail.llm.token_counts import (
    PrefixCounter,
    TokenCounter,
    truncate_to_token_budget,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_text,
)

PATH = tokenizer_path(PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=PATH)
COUNTER = PrefixCounter(read_model(PATH))
FRAGMENTS = [*" \n\r▁=-al", "  ", "ing"]
PIECES = [
    REFERENCE_TOKENIZER.id_to_piece(piece_id).replace("▁", " ")
    for piece_id in range(len(REFERENCE_TOKENIZER))
]


def by_encoding(text):
    return list(
        map(
            len,
            REFERENCE_TOKENIZER.encode(
                [text[:end] for end in range(len(text) + 1)], num_threads=1
            ),
        )
    )


def assert_counts_match_reference(texts):
    counts, offsets = COUNTER.counts(pa.array(texts))
    assert [
        counts[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(by_encoding, texts))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_prefix_counts_match_reference_tokenizer(texts):
    assert_counts_match_reference(texts)


def test_prefix_counts_for_random_pieces_and_repeated_characters():
    rng = random.Random(0)
    concatenated = [
        "".join(rng.choices(PIECES[: rng.choice([900, len(PIECES)])], k=8))
        for _ in range(1500)
    ]
    char_runs = [
        char * length + suffix
        for char in " =-*.a0\t"
        for length in range(1, 70, 3)
        for suffix in ("", "x")
    ]
    assert_counts_match_reference(
        concatenated
        + char_runs
        + [text[:400] for text in EDGE_CASE_TEXTS if text is not None]
    )


def test_with_counts_returns_token_count_and_longest_prefix_within_limit(spark):
    texts = [text and text[:500] for text in EDGE_CASE_TEXTS] + [
        generate_text(random.Random(1), num_words) for num_words in range(1, 12)
    ]
    docs_df = create_documents_df(
        spark, [(None, text) for text in texts * 2]
    ).withColumn("n_tokens", F.lit("mine"))
    actual = TokenCounter(PATH).with_counts(docs_df, limit=12).collect()
    assert len(actual) == 2 * len(texts)
    for row in actual:
        counts = by_encoding(row.text or "")
        max_prefix_length = max(end for end, count in enumerate(counts) if count <= 12)
        assert (row.n_tokens, row.over_limit) == (counts[-1], counts[-1] > 12)
        assert (row.fit_chars, row.fit_tokens) == (
            max_prefix_length,
            counts[max_prefix_length],
        )


def test_precomputed_prefix_counts_support_truncation_to_any_budget(spark):
    text = "The international understanding of 😀𝔘 things"
    prefix_counts_df = TokenCounter(PATH).with_prefix_counts(
        documents(spark, [text] * 16)
    )
    truncated_df = prefix_counts_df.select(
        "doc_id",
        truncate_to_token_budget(
            F.col("text"), F.col("prefix_counts"), F.col("doc_id")
        ),
    )
    counts = by_encoding(text)
    assert counts != sorted(counts)
    for budget, prefix in truncated_df.collect():
        assert (
            prefix
            == text[: max(end for end, count in enumerate(counts) if count <= budget)]
        )


def test_counts_tokens_in_very_long_texts(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 900_000),
        generate_text(rng, 20_000).replace(" ", ""),
        " " * 100_001,
    ]
    counts_df = (
        TokenCounter(PATH)
        .with_counts(documents(spark, texts))
        .select("doc_id", "n_tokens")
    )
    assert sorted(map(tuple, counts_df.collect())) == list(
        enumerate(map(len, REFERENCE_TOKENIZER.encode(texts)))
    )


def test_empty_input_returns_no_rows(spark):
    assert TokenCounter(PATH).with_counts(documents(spark, [])).collect() == []
