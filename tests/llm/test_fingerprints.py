import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.fingerprints import Fingerprinter, fingerprint_similarity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def generalised_jaccard(left_text, right_text):
    left_counts = Counter(left_text.lower().split())
    right_counts = Counter(right_text.lower().split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def test_collision_rate_estimates_generalised_jaccard_similarity(spark):
    rng, n_samples = random.Random(0), 4096
    text = generate_text(rng, 400, vocabulary=150)
    pairs = [
        ("a", "a a a"),
        ("a " * 50 + "b", "A " + "b " * 50),
        ("a " * 900 + "b " * 100, "a " * 1000 + "b " * 70),
        (text, text.upper()),
        (text, f"{text} {text}"),
        (text, "nothing in common"),
        *((text, apply_random_edits(rng, text, n_edits)) for n_edits in (5, 60, 400)),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = Fingerprinter(n_samples).with_fingerprints(
        pairs_df, first="one", second="other"
    )
    for left_text, right_text, estimate in fingerprints_df.select(
        "one", "other", fingerprint_similarity("first", "second")
    ).collect():
        exact = generalised_jaccard(left_text, right_text)
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / n_samples)
        )


def test_fingerprint_depends_only_on_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 500_000, vocabulary=300_000),
    ]
    df = documents(spark, texts).coalesce(1).withColumn("fingerprint", F.lit(0))
    actual = dict(
        Fingerprinter().with_fingerprints(df).select("doc_id", "fingerprint").collect()
    )
    assert actual == {
        doc_id: Fingerprinter().of_texts(pa.array([text or ""]))[0].as_py()
        for doc_id, text in enumerate(texts)
    }
    assert {doc_id for doc_id in actual if actual[doc_id] == "0" * 512} == {
        doc_id for doc_id in actual if not (texts[doc_id] or "").strip()
    }


def test_bigram_terms_are_sensitive_to_word_order():
    texts = pa.array(["one two three four", "four three two one"])
    assert len(Fingerprinter().of_texts(texts).unique()) == 1
    assert len(Fingerprinter(term_words=2).of_texts(texts).unique()) == 2


def test_handles_empty_input(spark):
    assert Fingerprinter().with_fingerprints(documents(spark, [])).collect() == []
