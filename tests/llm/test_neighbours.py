"""Tests that multi-probe LSH search meets its recall target with exact scores and ordering."""

from itertools import product

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.neighbours import NeighbourSearch, PStableHashFamily, recall
from orderloom.llm.vectors import select_probe_keys
from tests.llm.corpus import (
    create_documents,
    generated_rows,
    unit_vectors,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_SETTINGS, data_folder, collect_rows, settings

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(results, rows: list[tuple], query_stride: int) -> float:
    """Assert that each query has five correctly scored and ordered results, then return recall against brute force."""
    normalized = dict(
        zip(
            (vec_id for vec_id, _ in rows),
            unit_vectors([vector for _, vector in rows]),
            strict=True,
        )
    )
    results, hits = sorted(collect_rows(results)), []
    for query_id in (vec_id for vec_id in normalized if vec_id % query_stride == 0):
        scores = {
            vec_id: (normalized[query_id] * vector).sum().round(13)
            for vec_id, vector in normalized.items()
            if vec_id != query_id
        }
        ranks, ids, actual_scores = zip(
            *(row[1:] for row in results if row[0] == query_id), strict=True
        )
        nearest = sorted(
            scores, key=lambda vec_id, scores=scores: (-scores[vec_id], vec_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(ids) == [
            vec_id for vec_id in nearest if vec_id in ids
        ]
        assert actual_scores == pytest.approx(
            [scores[vec_id] for vec_id in ids], abs=1e-12
        )
        hits += [vec_id in ids for vec_id in nearest[:5]]
    return np.mean(hits)


def clustered_rows() -> list[tuple]:
    """Generate small clusters plus one cluster of exact and near duplicates holding a third of all rows."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(100, 24))
    hot_centre = rng.normal(size=24)
    clusters = np.repeat(centres, 12, axis=0) + 0.3 * rng.normal(size=(1200, 24))
    vectors = np.concatenate(
        [clusters, [hot_centre] * 200, hot_centre + 0.05 * rng.normal(size=(400, 24))]
    )
    return list(enumerate(rng.permutation(vectors).tolist()))


def test_probes_are_ordered_by_cost():
    costs = np.random.default_rng(0).random((4, 3))
    keys = np.array(
        [[option * 3**position for option in range(3)] for position in range(4)],
        np.uint64,
    )
    probes = sorted(
        product(range(3), repeat=4), key=lambda probe: costs[range(4), probe].sum()
    )
    assert select_probe_keys(costs, keys, 20).tolist() == [
        keys[range(4), probe].sum() for probe in probes[:20]
    ]


def test_hot_cluster_is_searched_in_tiles(spark):
    rows = clustered_rows()
    search = NeighbourSearch(tables=4, bucket_rows=8, tile_rows=16)
    embeddings_df = create_documents(spark, rows, SCHEMA)
    with settings(spark, LARGE_SCALE_SETTINGS):
        approx_df, exact_df = (
            search.search(embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), exact)
            for exact in (False, True)
        )
        assert validate_and_compute_recall(exact_df, rows, 10) == 1
        assert (
            0.9
            <= recall(approx_df, exact_df)
            == pytest.approx(validate_and_compute_recall(approx_df, rows, 10))
        )


def test_query_with_too_few_candidates_falls_back_to_full_scan(spark, monkeypatch):
    monkeypatch.setattr(
        NeighbourSearch,
        "fit",
        lambda *_: PStableHashFamily(24, tables=2, hashes=12, width=0.001),
    )
    rows = list(enumerate(np.random.default_rng(4).normal(size=(60, 24)).tolist()))
    embeddings_df = create_documents(spark, rows, SCHEMA)
    assert (
        validate_and_compute_recall(
            NeighbourSearch().search(
                embeddings_df, embeddings_df.filter("vec_id % 10 = 0")
            ),
            rows,
            10,
        )
        == 1
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0.0], [1.0, None], [float("nan")], [float("-inf")]]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0]),
        (12, [2.0, 0.0]),
        *[(11, [1e300])] * 2,
        (13, [0.0, -1.0]),
        (None, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(create_documents(spark, rows, SCHEMA))
    result_df = NeighbourSearch().search(
        embeddings_df, embeddings_df.filter("vec_id <= 10")
    )
    assert sorted(collect_rows(result_df)) == [
        (10, 1, 11, 1.0),
        (10, 2, 12, 1.0),
        (10, 3, 13, 0.0),
    ]
    assert NeighbourSearch().search(embeddings_df.limit(0), embeddings_df).count() == 0
    assert (
        NeighbourSearch().search(embeddings_df.limit(0), embeddings_df.limit(0)).count()
        == 0
    )


def test_query_meets_recall_target(spark):
    result_df = queries.nearest_embeddings(spark, data_folder("sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            result_df,
            generated_rows("embeddings", "vec_id", "embedding", scale="sf0.1"),
            50,
        )
        >= 0.95
    )
