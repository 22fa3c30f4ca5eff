"""Tests for similarity joins against a brute-force pairwise comparison. The misspelled names are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderloom.operators import similarity
from orderloom.operators.similarity import edit_distance_pairs, trigram_pairs
from orderloom.sources.tables import create_small_dataframe
from tests.support import collect_rows

LETTERS = "abcdefgh й😀"


def add_typo(name, rng):
    position = rng.randrange(len(name) + 1)
    return (
        name[:position]
        + rng.choice(["", rng.choice(LETTERS)])
        + name[position + rng.randrange(2) :]
    )


def generate_name_variants():
    rng = random.Random(11)
    names = {"aaaaaaaa", "aaaaaaaaa", "abababab", "babababa", "short", "shorts"}
    for length, suffix in [
        (8, ""),
        (9, ""),
        (4, " wholesale ltd"),
        (17, ""),
        (20, " wholesale ltd"),
        (66, ""),
    ] * 3:
        variants = ["".join(rng.choices(LETTERS, k=length)) + suffix]
        for _ in range(9):
            variants.append(add_typo(rng.choice(variants), rng))
        names.update(variants)
    return sorted(names)


def bounded_edit_distance(a, b, max_edits):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b:
        return len(a) + len(b)
    if max_edits == 0:
        return 1
    return 1 + min(
        bounded_edit_distance(x, y, max_edits - 1)
        for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def jaccard(a, b):
    trigrams_a, trigrams_b = (
        {name[start : start + 3] for start in range(len(name) - 2)} for name in (a, b)
    )
    return len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b)


NAMES = generate_name_variants()
PAIRS = list(combinations([name for name in NAMES if len(name) >= 8], 2))


@pytest.fixture
def names(spark):
    return create_small_dataframe(
        spark, [(name,) for name in [*NAMES, *NAMES[:20], None]], "name string"
    )


@pytest.mark.parametrize(("edits", "crowded"), [(2, 1000), (2, 3), (1, 4), (3, 8)])
def test_edit_distance_pairs_match_brute_force_for_any_block_size(
    names, edits, crowded
):
    expected = [
        (a, b, distance)
        for a, b in PAIRS
        if (distance := bounded_edit_distance(a, b, edits)) <= edits
    ]
    assert len(expected) > 50
    assert (
        sorted(collect_rows(edit_distance_pairs(names, edits, 8, crowded))) == expected
    )


@pytest.mark.parametrize(("threshold", "crowded"), [(0.8, 1000), (0.8, 1), (0.5, 4)])
def test_trigram_pairs_match_brute_force_for_any_block_size(names, threshold, crowded):
    expected = [(a, b, jaccard(a, b)) for a, b in PAIRS if jaccard(a, b) >= threshold]
    assert len(expected) > 50
    assert sorted(collect_rows(trigram_pairs(names, threshold, 8, crowded))) == expected


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs generated by each similarity join."""
    candidate_counts = []
    original_candidate_pairs = similarity._candidate_pairs

    def record_candidate_count(*args):
        pairs_df = original_candidate_pairs(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(similarity, "_candidate_pairs", record_candidate_count)
    return candidate_counts


def test_candidate_count_grows_subquadratically_for_long_templated_names(
    spark, compared
):
    rng = random.Random(5)
    vocabularies = [
        ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)) for _ in range(8)]
        for _ in range(5)
    ]
    candidate_counts = []
    for num_names in (1000, 4000):
        names = [
            (" ".join(map(rng.choice, vocabularies)) + " ltd",)
            for _ in range(num_names)
        ]
        trigram_pairs(create_small_dataframe(spark, names, "name string"), 0.8, 8, 32)
        candidate_counts.append(compared[-1])
    assert candidate_counts[1] < 4**1.5 * candidate_counts[0]


@pytest.mark.parametrize(
    ("find", "tolerance"), [(edit_distance_pairs, 2), (trigram_pairs, 0.8)]
)
def test_common_suffix_does_not_cause_all_pairs_comparison(
    spark, compared, find, tolerance
):
    prefix = F.substring(F.md5(F.col("id").cast("string")), 1, 8)
    find(
        spark.range(4000).select(F.concat(prefix, F.lit(" cold storage & sons ltd"))),
        tolerance,
        8,
        16,
    )
    assert compared[0] < 4000 * 4000 / 20
