"""Test embedding matches and duplicate groups against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import find_component_roots, table, with_clashing_columns
from tillhouse.llm.embedding_dedup import find_embedding_groups

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_groups(embeddings, labels, threshold):
    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    roots = find_component_roots(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize(
    ("size", "settings"),
    [
        (64, {}),
        (10, {"block_size": 3, "cell_rows": 12}),
        (20, {"cell_rows": 25, "threshold": 0.9}),
    ],
)
def test_groups_match_brute_force(spark, size, settings):
    rng = np.random.default_rng(size)
    # A third of the vectors cluster around one centroid, and many pairs are close to the threshold.
    centroids = rng.normal(size=(80, size))[np.maximum(rng.integers(-40, 80, 600), 0)]
    embeddings = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0, 0.45, (600, 1)
    )
    embeddings *= rng.uniform(1, 9, (600, 1))
    embeddings[500:] = embeddings[rng.integers(0, 20, 100)]
    labels = rng.integers(0, 2, 600)
    vectors = table(
        spark, zip(range(600), embeddings.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    expected = brute_force_groups(embeddings, labels, settings.get("threshold", 0.93))
    assert_rows(find_embedding_groups(vectors, within="label", **settings), expected)


def test_counts_matches_in_large_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(0)
    cluster_size = 60_000
    embeddings = np.vstack(
        [
            1 + rng.normal(0, 0.05, (cluster_size, 16)),
            1 + rng.normal(0, 0.45, (200, 16)),
        ]
    )
    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    outlier_matches = normalized[cluster_size:] @ normalized.T >= 0.93
    expected = np.append(
        cluster_size - 1 + outlier_matches[:, :cluster_size].sum(axis=0),
        outlier_matches.sum(axis=1) - 1,
    )
    vectors = table(
        spark, enumerate(embeddings.tolist()), "vec_id long, embedding array<double>"
    )
    assert_rows(
        find_embedding_groups(vectors).select("vec_id", "n_links"),
        list(enumerate(expected.tolist())),
    )


def test_invalid_and_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1)]
    rows += [(31, [1e300, 2e300], 1), (32, [1e-300, 2e-300], 1), (None, [1.0, 2.0], 1)]
    groups = find_embedding_groups(
        with_clashing_columns(table(spark, rows, VECTORS_SCHEMA)), within="label"
    )
    assert_rows(
        groups, [*singletons, (30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    )


def test_threshold_is_inclusive_and_labels_are_ignored_by_default(spark):
    vectors = table(
        spark,
        [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [1.0, 1.0, 1.0, 1.0], None)],
        VECTORS_SCHEMA,
    )
    assert_rows(
        find_embedding_groups(vectors, threshold=0.5),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_handles_empty_input(spark):
    assert_rows(find_embedding_groups(table(spark, [], VECTORS_SCHEMA)), [])
