import math
import random
from collections import Counter, defaultdict

import pytest

from shoptrail.llm.pieces import Vocabulary, read_model
from shoptrail.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from shoptrail.llm.segmentation import PieceCodec, piece_log_probabilities
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

CODEC = PieceCodec(tokenizer_path(PIECE_MODEL_FILE))
VOCABULARY = Vocabulary(read_model(CODEC.model_path))
REFERENCE_TOKENIZER = VOCABULARY.library
PIECE_TO_ID = {text: piece_id for piece_id, text in enumerate(VOCABULARY.texts) if text}


def enumerate_segmentations(text, alpha):
    """Return the exact probability of every segmentation, computed by brute-force enumeration."""

    def generate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in PIECE_TO_ID:
                yield from (
                    (PIECE_TO_ID[suffix[:end]], *tail)
                    for tail in generate_segmentations(suffix[end:])
                )

    log_probs = piece_log_probabilities(VOCABULARY)
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in generate_segmentations(f" {text}")
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def group_samples_by_key(samples_df):
    samples_by_key = defaultdict(list)
    for row in sorted(samples_df.collect(), key=lambda row: row["sample"]):
        samples_by_key[row.doc_id].append(row)
    return samples_by_key


def test_encode_and_decode_match_reference_tokenizer(spark):
    encoded_df = documents(spark, EDGE_CASE_TEXTS).withColumn("ids", CODEC.encode())
    for row in encoded_df.withColumn("decoded", CODEC.decode()).collect():
        assert (row.ids, row.decoded) == (
            REFERENCE_TOKENIZER.encode(row.text or ""),
            row.text or "",
        )


def test_decode_handles_null_special_and_invalid_ids(spark):
    hello_ids = REFERENCE_TOKENIZER.encode("hello")
    partial_utf8_id = REFERENCE_TOKENIZER.piece_to_id("<0xC3>")
    inputs = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -5, *hello_ids, 10**6],
        [*hello_ids, partial_utf8_id],
    ]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in inputs], "ids array<int>"
    ).select(CODEC.decode())
    assert [text for (text,) in decoded_df.collect()] == [
        "",
        "",
        "hello",
        "hello",
        "hello\N{REPLACEMENT CHARACTER}",
    ]


def test_large_sample_size_returns_every_segmentation_once(spark):
    texts = ["a", "there", "to be", "1 é  x"]
    samples = group_samples_by_key(
        CODEC.sample(documents(spark, texts), samples=100, alpha=0.5)
    )
    for doc_id, text in enumerate(texts):
        expected = enumerate_segmentations(text, 0.5)
        assert len(samples[doc_id]) == len(expected)
        assert {
            tuple(row.ids): math.exp(row.log_probability) for row in samples[doc_id]
        } == pytest.approx(expected)
        assert {row.log_inclusion for row in samples[doc_id]} == {0}


def test_samples_without_replacement_with_unbiased_estimates(spark):
    num_docs = 12_000
    exact_probs = enumerate_segmentations("in the", 0.15)
    samples = group_samples_by_key(
        CODEC.sample(documents(spark, ["in the"] * num_docs), samples=3, alpha=0.15)
    ).values()
    first_draw_counts, second_draw_counts = (
        Counter(tuple(rows[index].ids) for rows in samples) for index in (0, 1)
    )
    estimates = Counter()
    for row in (row for rows in samples for row in rows):
        estimates[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / num_docs
        )
    for ids, probability in exact_probs.items():
        second_draw_prob = sum(
            p * probability / (1 - p)
            for other_ids, p in exact_probs.items()
            if other_ids != ids
        )
        tolerance = 4 * math.sqrt(probability / num_docs)
        assert first_draw_counts[ids] / num_docs == pytest.approx(
            probability, abs=tolerance
        )
        assert second_draw_counts[ids] / num_docs == pytest.approx(
            second_draw_prob, abs=tolerance
        )
        assert estimates[ids] == pytest.approx(probability, abs=tolerance)


def test_samples_of_edge_case_and_long_texts_are_distinct_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a literal ▁ mark",
        "日本語" * 2000,
        "7" * 5000,
        generate_text(random.Random(0), 200_000),
    ]
    samples = group_samples_by_key(
        CODEC.sample(add_conflicting_columns(documents(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        assert (
            len({tuple(row.ids) for row in samples[doc_id]})
            == len(samples[doc_id])
            >= 1
        )
        assert all(
            REFERENCE_TOKENIZER.decode(row.ids) == (text or "") and row.round_trip
            for row in samples[doc_id]
        )
        assert all(-math.inf < row.log_inclusion <= 0 for row in samples[doc_id])
    assert [row.ids for row in samples[0]] == [[]]
    assert len(samples[len(texts) - 1]) == 3


def test_sampling_is_deterministic_per_key_and_seed(spark):
    rng = random.Random(1)
    rows = [(key, generate_text(rng, 40)) for key in [None, *range(30)]]
    baseline = group_samples_by_key(
        CODEC.sample(create_documents_df(spark, rows).coalesce(1))
    )
    assert (
        group_samples_by_key(CODEC.sample(create_documents_df(spark, rows[::-1])))
        == baseline
    )
    assert all(
        samples != baseline[key]
        for key, samples in group_samples_by_key(
            CODEC.sample(create_documents_df(spark, rows), seed=1)
        ).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert CODEC.sample(documents(spark, [])).collect() == []
