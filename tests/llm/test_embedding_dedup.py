"""Tests that LSH deduplication finds the same links as brute force and counts each link once."""

from collections import Counter

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.embedding_dedup import (
    CrossPolytopes,
    hadamard_transform,
    link_embeddings,
)
from tests.llm.corpus import (
    create_documents,
    generated_rows,
    reference_connected_components,
    unit_vectors,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_SETTINGS, data_folder, collect_rows, settings

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    normalized = unit_vectors(vectors)
    links = ids[
        np.argwhere(
            np.triu(
                (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels), 1
            )
        )
    ].tolist()
    link_counts = Counter(sum(links, []))
    roots = reference_connected_components(ids.tolist(), links)
    return sorted(
        (vec_id, link_counts[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    )


def test_transform_of_identity_is_hadamard_matrix():
    matrix = hadamard_transform(np.eye(16))
    assert (np.abs(matrix) == 1).all() and (matrix @ matrix.T == 16 * np.eye(16)).all()


@pytest.mark.parametrize("size", [1000, 10**7])
def test_pairs_at_threshold_collide_at_any_corpus_size(size):
    hash_family = CrossPolytopes.design(size, 50, 0.93, 0.01, probes=6, seed=1)
    base, orthogonal = np.linalg.qr(np.random.default_rng(7).normal(size=(500, 64, 2)))[
        0
    ].T
    left = hash_family.buckets(base.T)
    right = hash_family.buckets((0.93 * base + (1 - 0.93**2) ** 0.5 * orthogonal).T)
    assert ((left == right[..., :1]) | (right == left[..., :1])).any(
        axis=(1, 2)
    ).mean() > 0.97
    assert (left == np.roll(left, 1, axis=0)[..., :1]).any(axis=(1, 2)).mean() < 0.02


@pytest.mark.parametrize(
    ("chunk_items", "changed"), [(256, {}), (8, LARGE_SCALE_SETTINGS)]
)
def test_clusters_of_varying_density_match_brute_force(spark, chunk_items, changed):
    rng = np.random.default_rng(1)
    clusters = [
        (40, 0.0),
        (90, 0.1),
        (60, 0.2),
        (60, 0.28),
        *[(3, 0.25)] * 20,
        *[(1, 0.0)] * 60,
    ]
    vectors = np.concatenate(
        [
            rng.normal(size=48) + noise * rng.normal(size=(n, 48))
            for n, noise in clusters
        ]
    )
    vectors = np.concatenate([vectors, vectors[100:200:5]])
    ids = rng.permutation(len(vectors)) - 100
    rows = [
        (int(vec_id), vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    with settings(spark, changed):
        result_df = link_embeddings(
            create_documents(spark, rows, SCHEMA),
            miss_rate=1e-6,
            chunk_items=chunk_items,
        )
        assert sorted(collect_rows(result_df)) == brute_force(rows)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [(12, [1.0], None), (13, [1.0], None)]
    rows += [
        (20, [1e-200], 1),
        (21, [1e200, 0.0], 1),
        (21, [1e200, 0.0], 1),
        (None, [1.0], 1),
        (22, [1.0], 2),
    ]
    result_df = link_embeddings(
        with_conflicting_columns(create_documents(spark, rows, SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 22]]
    assert sorted(collect_rows(result_df)) == sorted(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )
    assert link_embeddings(create_documents(spark, [], SCHEMA)).count() == 0


def test_query_matches_brute_force(spark):
    result_df = queries.near_duplicate_embeddings(spark, data_folder("sf0.001"))
    assert result_df.dtypes == [
        *((name, "bigint") for name in ("vec_id", "n_links", "component_id")),
        ("kept", "boolean"),
    ]
    assert sorted(collect_rows(result_df)) == brute_force(
        generated_rows("embeddings", "vec_id", "embedding", "label")
    )
