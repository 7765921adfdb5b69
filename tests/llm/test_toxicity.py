"""Tests for the toxicity filter. All documents, including their insults and deliberate misspellings, are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.deobfuscation import _DROPPED, _Lattice
from shoptrail.llm.toxicity import ToxicityModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    generate_text,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "buffoon"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)

    def random_insult():
        return rng.choice([*INSULTS, f"qwux{generate_text(rng, 1)}"])

    clean_texts = [
        f"{generate_text(rng, rng.randint(5, 80))}. In {rng.randint(1, 2030)}, {generate_text(rng, 9)}!"
        for _ in range(900)
    ]
    toxic_texts = [
        f"{generate_text(rng, 20)} {random_insult()} {generate_text(rng, rng.randint(5, 60))} {random_insult()}."
        for _ in range(150)
    ]
    near_duplicate_base = f"{generate_text(rng, 200)} teapot idiot loser"
    texts = (
        clean_texts
        + toxic_texts
        + [apply_random_edits(rng, near_duplicate_base, 1) for _ in range(100)]
    )
    labels = [
        (doc_id, int(doc_id >= len(clean_texts))) for doc_id in range(len(texts))
    ] + [(None, 1), (3, None), (4, 7)]
    return ToxicityModel.fit(
        documents(spark, texts + EDGE_CASE_TEXTS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("baba 1d10t bebe", "baba idiot bebe"),
        ("$tup!d L0SER!", "stupid loser!"),
        ("w0rth1e$$", "worthless"),
        ("baba s t u p i d bebe", "baba stupid bebe"),
        ("l.o.s.e.r, i-d-i-o-t", "loser, idiot"),
        ("l 0 s 3 r  ! d i o 7  s. t. u. p. i. d.", "loser idiot stupid."),
        ("baba wor thless bebe idi ot, buf foon", "baba worthless bebe idiot, buffoon"),
        ("wor\nthless idi  ot idiot loser", "wor\nthless idi  ot idiot loser"),
        ("stuuuupiiid buffffooooon", "stupid buffoon"),
        (
            "idi\N{CYRILLIC SMALL LETTER O}t ｌｏｓｅｒ stu\N{ZERO WIDTH SPACE}pid",
            "idiot loser stupid",
        ),
        ("in 1984, buffoon  baba!\n\n3 1 0 ", "in 1984, buffoon  baba!\n\n3 1 0 "),
        ("\N{ZERO WIDTH SPACE}", ""),
        ("", ""),
    ],
)
def test_restore_deobfuscates_text(model, written, meant):
    assert model.restorer.restore(pa.array([written])).to_pylist() == [meant]


def test_restore_does_not_merge_plain_words_or_cross_document_boundaries(model):
    texts = [generate_text(random.Random(2), 20_000), "wor ", "thless"]
    assert model.restorer.restore(pa.array(texts)).to_pylist() == texts


@pytest.mark.parametrize(
    "written", ["b4b1", "l 0 5 e", "d!!1d0", "b*b*", "aa-b3e", "idi ot"]
)
def test_restore_selects_minimum_cost_lattice_path(model, written):
    lattice, costs = _Lattice(pa.array([written])), {}
    for path in product(
        *(
            zip(*lattice.readings_at(np.array([position]))[1:])
            for position in range(len(written))
        )
    ):
        context = 0
        path_cost = sum(int(cost) for _, _, cost in path)
        for symbol in [
            *(int(symbol) for reading, symbol, _ in path if reading != _DROPPED),
            0,
        ]:
            path_cost += int(model.restorer.costs[context, symbol])
            context = (context * 32 + symbol) % 32**3 if symbol else 0
        candidate = (
            lattice.spell(np.array([reading for reading, _, _ in path]))[0]
            .as_py()
            .decode()
        )
        costs[candidate] = min(path_cost, costs.get(candidate, path_cost))
    assert costs[model.restorer.restore(pa.array([written]))[0].as_py()] == min(
        costs.values()
    )


def test_drops_unseen_toxic_documents_and_keeps_clean_ones(spark, model):
    rng = random.Random(1)
    insults = [
        "idiot stupid",
        "1d10t, l0s3r",
        "s t u p i d baba l o s e r",
        "worthlessss IDIOT!!!",
        "qwuxa qwuxen",
    ]
    toxic_texts = [
        f"{generate_text(rng, num_words)} {insult} {generate_text(rng, num_words)}"
        for insult in insults
        for num_words in (3, 40, 100_000)
    ]
    clean_texts = (
        [generate_text(rng, rng.randint(1, 300)) for _ in range(200)]
        + EDGE_CASE_TEXTS * 2
        + ["teapot teapot", generate_text(rng, 10**6)]
    )
    docs_df = create_documents_df(
        spark, [(None, text) for text in toxic_texts + clean_texts]
    ).withColumn("score", F.lit("mine"))
    assert [tuple(row) for row in model.drop_toxic(docs_df).collect()] == [
        (None, text, "mine") for text in clean_texts
    ]
    scored_rows = model.with_scores(docs_df).drop("text").collect()
    assert [row.predicted for row in scored_rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["idiot", None], []), (["idiot", None], [(0, 0), (1, 0)])],
)
def test_drops_nothing_when_trained_without_toxic_examples(spark, texts, labels):
    docs_df = documents(spark, texts)
    assert ToxicityModel.fit(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).drop_toxic(docs_df).count() == len(texts)


@pytest.mark.parametrize(
    ("kind", "clean", "odd"),
    [("double", 0.0, [1.5, float("nan")]), ("string", "0", ["unsure"])],
)
def test_fit_ignores_non_binary_labels(spark, kind, clean, odd):
    rng = random.Random(3)
    docs_df = documents(
        spark,
        [generate_text(rng, 20) + " idiot" * (doc_id < 40) for doc_id in range(120)],
    )
    labels = [
        (doc_id, odd[doc_id % len(odd)] if doc_id < 40 else clean)
        for doc_id in range(120)
    ]
    assert (
        ToxicityModel.fit(
            docs_df, spark.createDataFrame(labels, f"doc_id long, toxic {kind}")
        ).lexicon
        == {}
    )
