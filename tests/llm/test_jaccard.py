"""Tests that the prefix-filtered Jaccard join finds exactly the same pairs as brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from orderloom.llm import cells, queries
from orderloom.llm.jaccard import JaccardJoin, part_sizes
from tests.llm.corpus import (
    create_documents,
    apply_random_edits,
    generated_rows,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_SETTINGS, data_folder, collect_rows, settings


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets: dict, threshold: str = "0.75") -> dict:
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)
    }
    similarities = {
        (a, b): Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
        if overlap
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def assert_components(result_df, rows):
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    roots = reference_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets)
    )
    assert sorted(row[:3] for row in collect_rows(result_df)) == sorted(
        (n, len(shingle_sets[n]), roots[n]) for n in shingle_sets
    )


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate exact duplicates, near duplicates around the threshold, an edit chain and texts sharing a passage."""
    rng = random.Random(seed)
    base, revision, passage = (random_words(rng, count) for count in (90, 90, 50))
    texts = [base] * 20 + [
        apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(70)
    ]
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(40)]
    affixes = [random_words(rng, rng.randint(1, 9)) for _ in range(12)]
    texts += [rng.choice(affixes) + passage + rng.choice(affixes) for _ in range(70)]
    texts += [random_words(rng, rng.randint(0, 30)) for _ in range(30)]
    return list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )


@search_settings(deadline=None, database=None)
@given(st.integers(), st.integers(1, 900), st.integers(1, 900))
def test_suffix_filter_never_underestimates_overlap(seed, left_size, right_size):
    rng = random.Random(seed)
    left, right = (
        set(rng.sample(range(1000), size)) for size in (left_size, right_size)
    )
    upper_bound = (
        part_sizes([np.array(sorted(left)), np.array(sorted(right))]).min(axis=0).sum()
    )
    assert len(left & right) <= upper_bound <= min(len(left), len(right))


@pytest.mark.parametrize(
    ("seed", "chunk_items", "changed"), [(1, 256, {}), (2, 4, LARGE_SCALE_SETTINGS)]
)
def test_components_match_brute_force(spark, seed, chunk_items, changed):
    rows = generate_near_duplicate_corpus(seed)
    join = JaccardJoin(block_bytes=8000, chunk_items=chunk_items)
    with settings(spark, changed):
        assert_components(join.components(create_documents(spark, rows)), rows)


@pytest.mark.parametrize(("words", "threshold"), [(5, "0.75"), (2, "0.9")])
def test_links_between_equivalence_classes_are_emitted_once(spark, words, threshold):
    rows = generate_near_duplicate_corpus(3)
    links_df, classes_df = JaccardJoin(words, float(threshold), chunk_items=8).pairs(
        create_documents(spark, rows)
    )
    canonical_ids = {
        shingles(text, words) or doc_id: doc_id
        for doc_id, text in sorted(rows, reverse=True)
    }
    expected = find_similar_pairs(
        {
            doc_id: ngrams
            for ngrams, doc_id in canonical_ids.items()
            if ngrams != doc_id
        },
        threshold,
    )
    assert sorted(collect_rows(links_df)) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert dict(collect_rows(classes_df.drop("n_shingles"))) == {
        n: canonical_ids[shingles(text, words) or n] for n, text in rows
    }


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    tile_row_counts = []
    original_compare = cells.compare_in_tiles
    template = random_words(rng, 184)
    rows = [
        (n, " ".join(template + [f"{n}.{word}" for word in range(20 + n % 40)]))
        for n in range(2000)
    ]

    def compare_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(cells, "compare_in_tiles", compare_spy)
    result_df = JaccardJoin(chunk_items=16).components(create_documents(spark, rows))
    # Any two pages share 180 shingles, so they link if they have at most 60 non-template words combined.
    assert dict(collect_rows(result_df.select("doc_id", "component_id"))) == {
        n: n if n % 40 > 20 else 0 for n in range(2000)
    }
    assert sum(tile_row_counts) < len(rows)


def test_threshold_boundary_and_edge_case_texts(spark):
    long_text = random_words(random.Random(4), 60_000)
    texts = ["a b c d e f g", "A\tb\nc  d e f g h", "a b c d e f"]
    texts += [None, None, "", " \n", "É x", "é x", "É X ", "x\xa0y"]
    rows = list(
        enumerate(
            [
                *texts,
                " ".join(long_text),
                " ".join(long_text[5000:]),
                "w " * 50,
                "w " * 5,
            ]
        )
    )
    result_df = JaccardJoin().components(create_documents(spark, rows))
    assert_components(result_df, rows)
    assert result_df.filter("doc_id = 1").first().component_id == 0


def test_keep_first_preserves_extra_columns_and_null_ids(spark):
    rows = [
        (None, "the same"),
        (1, "the same"),
        (1, "the same"),
        (2, "The same"),
        (3, "another"),
    ]
    documents_df = with_conflicting_columns(create_documents(spark, rows))
    deduped_df = JaccardJoin().keep_first(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        3,
    ]
    assert JaccardJoin().components(create_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    result_df = queries.near_duplicate_documents(spark, data_folder("sf0.001"))
    assert_components(result_df, generated_rows("documents", "doc_id", "text"))
