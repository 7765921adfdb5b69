import math

import numpy as np
import pytest

from shoptrail.llm.embeddings import EmbeddingJoin, find_candidate_intervals
from tests.llm.samples import compute_component_roots, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def collect_components(join, spark, rows):
    return sorted(
        map(
            tuple,
            join.components(
                add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
            ).collect(),
        )
    )


def brute_force_components(vectors, labels, threshold):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    roots = compute_component_roots(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in sorted(roots.items())
    ]


@pytest.mark.parametrize(
    ("join", "dimensions"),
    [
        (EmbeddingJoin(), 48),
        (EmbeddingJoin(threshold=0.995, axes=2, block_vectors=20), 3),
    ],
)
def test_links_and_components_match_brute_force(spark, join, dimensions):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(300, dimensions))[
        np.minimum(rng.integers(450, size=1500), 299)
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.1, 0.15], size=(len(centroids), 1)
    )
    labels = rng.choice([0, 0, 0, 1], size=len(vectors))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert collect_components(join, spark, rows) == brute_force_components(
        vectors, labels, join.threshold
    )


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (-1, [1.0, 0.0], 1),
        (-1, [1.0, 0.0], 1),
        (1, [1e300, 1e298], 1),
        (2, [1e-300, -0.0], 1),
    ]
    rows += [
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, *range(10, 24))]
    assert collect_components(EmbeddingJoin(), spark, rows) == [
        (-1, 2, -1, True),
        (1, 2, -1, False),
        (2, 2, -1, False),
        *singletons,
    ]


def test_prunes_distant_intervals_within_task():
    points = np.linspace(0, 100, 4096)[:, None]
    pairs = list(
        find_candidate_intervals(points, range(4096), range(4096), epsilon=0.2)
    )
    assert len(pairs) == 32 + 31


def test_prunes_distant_block_pairs(spark):
    bounding_boxes = [
        (0, 1000 - position, position, [float(position)], [position + 0.9])
        for position in range(300)
    ]
    schema = (
        "space long, block long, position long, low array<double>, high array<double>"
    )
    pairs_df = EmbeddingJoin().close_blocks(
        spark.createDataFrame(bounding_boxes, schema)
    )
    expected_pairs = [
        (block, other)
        for block in range(701, 1001)
        for other in (block - 1, block)
        if other > 700
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected_pairs


def test_handles_empty_input(spark):
    assert collect_components(EmbeddingJoin(), spark, []) == []
