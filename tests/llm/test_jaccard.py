import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shoptrail.llm.jaccard import JaccardJoin
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    compute_component_roots,
    generate_text,
    add_conflicting_columns,
)


def build_shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_components(texts, threshold_percent=80, shingle_size=5):
    shingle_sets = [build_shingles(text, shingle_size) for text in texts]
    links = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    roots = compute_component_roots(range(len(texts)), links)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id])
        for doc_id in range(len(texts))
    ]


def brute_force_links(texts):
    shingle_sets = [build_shingles(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    links = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    n_links = Counter(doc_id for link in links for doc_id in link[:2])
    members = [
        (doc_id, len(shingles), canonical_ids[doc_id], n_links[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    return members, [
        link
        for link in links
        if all(canonical_ids[doc_id] == doc_id for doc_id in link[:2])
    ]


def generate_near_duplicates(seed):
    """Generate near-threshold copies, a chain of cumulative edits, a shared passage and many exact duplicates."""
    rng = random.Random(seed)
    texts, passage = [], generate_text(rng, 60)
    for _ in range(12):
        original = generate_text(rng, rng.randint(6, 150))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3))
            for _ in range(rng.randint(1, 25))
        ]
    edited_text = generate_text(rng, 90)
    for _ in range(30):
        texts.append(edited_text := apply_random_edits(rng, edited_text, 1))
    texts += [f"{generate_text(rng, rng.randint(0, 20))} {passage}" for _ in range(60)]
    texts += (
        [generate_text(rng, 40)] * 130
        + EDGE_CASE_TEXTS * 2
        + ["One TWO", "one\ttwo\n", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_shingles=400, hot_documents=40),
        JaccardJoin(orders=1, hot_documents=1),
    ],
)
def test_components_match_brute_force_regardless_of_partitioning(spark, join):
    texts = generate_near_duplicates(join.hot_documents)
    assert sorted(
        map(tuple, join.components(documents(spark, texts)).collect())
    ) == brute_force_components(texts)


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(block_shingles=400, hot_documents=40)]
)
def test_links_match_brute_force_and_collapse_exact_duplicates(spark, join):
    texts = generate_near_duplicates(join.block_shingles)
    result_dfs = join.links(add_conflicting_columns(documents(spark, texts)))
    assert tuple(
        sorted(map(tuple, df.collect())) for df in result_dfs
    ) == brute_force_links(texts)


def test_custom_threshold_and_shingle_size(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 14), vocabulary=9) for _ in range(200)]
    result_df = JaccardJoin(
        threshold=0.45, shingle_words=2, block_shingles=64
    ).components(documents(spark, texts))
    assert sorted(map(tuple, result_df.collect())) == brute_force_components(
        texts, 45, 2
    )


def test_threshold_is_inclusive(spark):
    first = generate_text(random.Random(2), 14).split()
    second = generate_text(random.Random(3), 13).split()
    texts = [" ".join(words) for words in (first, first[:12], second, second[:11])]
    result_df = JaccardJoin().components(documents(spark, texts))
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 10, 0),
        (1, 8, 0),
        (2, 9, 2),
        (3, 7, 3),
    ]


def test_additional_orderings_prune_false_positive_candidates():
    n_docs, set_size = 60, 20
    shingle_indices = np.array(
        [[0, *range(1 + row * set_size, (row + 1) * set_size)] for row in range(n_docs)]
    ).ravel()
    args = (
        np.arange(n_docs * set_size, dtype=np.uint64),
        shingle_indices,
        np.full(n_docs, set_size),
        np.full(n_docs, set_size),
    )
    assert JaccardJoin(orders=1).candidates(*args).all()
    assert JaccardJoin(orders=3).candidates(*args).mean() < 0.1


def test_drop_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(4), 30)
    rows = [
        (7, text),
        (-3, text),
        (-3, text),
        (None, text),
        (8, None),
        (8, None),
        (9, None),
        (5, "a"),
        (5, "b"),
    ]
    input_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = JaccardJoin().drop_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(
        (row.doc_id, row.text, row.component_id) for row in deduplicated_df.collect()
    ) == [
        (-3, text, "mine"),
        (5, "b", "mine"),
        (8, None, "mine"),
        (9, None, "mine"),
    ]


@pytest.mark.parametrize("shortest_tails", [[], [0], [5] * 100])
def test_shared_template_does_not_cause_quadratic_blowup(
    spark, monkeypatch, shortest_tails
):
    rng = random.Random(6)
    assignment_counts = []
    original_links = JaccardJoin._links
    template = generate_text(rng, 44)
    texts = [
        f"{template} {generate_text(rng, n_words, 10**5)}"
        for n_words in [*shortest_tails, *rng.choices(range(6, 11), k=600)]
    ]

    def count_tile_assignments(join, assignments_df):
        assignment_counts.append(assignments_df.selectExpr("explode(tiles)").count())
        return original_links(join, assignments_df)

    monkeypatch.setattr(JaccardJoin, "_links", count_tile_assignments)
    result_df = JaccardJoin(block_shingles=400).components(documents(spark, texts))
    assert sorted(map(tuple, result_df.collect())) == brute_force_components(texts)
    assert sum(assignment_counts) < 3 * len(texts)


def test_handles_very_long_texts(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 300_000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 500),
        long_text[: len(long_text) // 2],
    ]
    assert sorted(
        map(tuple, JaccardJoin().components(documents(spark, texts)).collect())
    ) == brute_force_components(texts)


def test_handles_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []
    assert [df.collect() for df in JaccardJoin().links(documents(spark, []))] == [
        [],
        [],
    ]
