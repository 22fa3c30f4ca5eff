"""Tests that mixing meets per-source targets by Pareto sampling whole documents."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.mixing import MixConfig, allocate_copies, mix_documents
from tests.llm.corpus import create_documents, with_conflicting_columns
from tests.support import (
    LARGE_SCALE_SETTINGS,
    collect_multiset,
    data_folder,
    physical_plan,
    settings,
)

SCHEMA = "doc_id long, text string, source string"


def totals_by_source(allocation_df) -> dict:
    totals_df = allocation_df.groupBy("source").agg(
        F.first("target"), F.sum(F.col("size") * F.col("copies"))
    )
    return {
        source: (target, allocated) for source, target, allocated in totals_df.collect()
    }


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    # Of 1,500 words, a is capped at 200 and then c at 400. The other 900 are split 1:3 between b and the null source.
    sources = ["a"] * 10 + ["b"] * 30 + ["c"] * 20 + [None] * 40
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    totals = totals_by_source(
        allocate_copies(create_documents(spark, rows, SCHEMA), queries.TRAINING_MIX)
    )
    assert totals == {
        "a": (200, 200),
        "b": (225, 230),
        "c": (400, 400),
        None: (675, 680),
    }


def test_named_weights_with_infeasible_budget(spark):
    documents_df = create_documents(
        spark, [(1, "a b", "kept"), (2, "c d e", None), (3, "f", "unnamed")], SCHEMA
    )
    totals = totals_by_source(
        allocate_copies(
            documents_df, MixConfig({"kept": 1, None: 5}, budget=9, max_repeats=3)
        )
    )
    assert totals == {"kept": (6, 6), None: (9, 9), "unnamed": (0, 0)}


def test_samples_have_fixed_size_and_unequal_inclusion_probabilities(spark):
    # Sizes 63 and 89 fall in the same stratum, so only their ranks distinguish them.
    documents_df = create_documents(
        spark, [(n, "w " * (63, 89)[n % 2], "s") for n in range(4000)], SCHEMA
    )
    config = MixConfig([1], budget=0.4, length_bias=3)
    samples = [
        allocate_copies(documents_df, replace(config, seed=seed))
        .where("copies = 1")
        .collect()
        for seed in (0, 1)
    ]
    assert len(samples[0]) == len(samples[1]) and set(samples[0]) != set(samples[1])
    scale = 0.4 * (63 + 89) / (63**4 + 89**4)
    for size, sampled_count in Counter(row["size"] for row in samples[0]).items():
        assert sampled_count / 2000 == pytest.approx(scale * size**3, abs=0.03)


def test_skewed_source_meets_target_regardless_of_query_plan(spark):
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["Z", "a", "b", "é", None]
    rows = [
        (n, "w\t" * int(rng.lognormvariate(4, 1)), rng.choice(sources))
        for n in range(3000)
    ]
    allocation_df = allocate_copies(
        create_documents(spark, rows, SCHEMA), queries.TRAINING_MIX
    )
    assert all(
        allocated == pytest.approx(target, rel=0.01)
        for target, allocated in totals_by_source(allocation_df).values()
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        mixed_df = mix_documents(
            create_documents(spark, rows[::-1], SCHEMA).repartition(7),
            queries.TRAINING_MIX,
        )
        assert collect_multiset(mixed_df) == +Counter(
            {rows[row.doc_id]: row.copies for row in allocation_df.collect()}
        )


def test_mix_preserves_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "no id", "a"),
        (3, "x " * 300_000, "a"),
        (4, "y", "a"),
        (4, "y", "a"),
    ]
    documents_df = with_conflicting_columns(
        create_documents(spark, [*rows, (5, " ", "blank")], SCHEMA)
    )
    mixed_df = mix_documents(documents_df, MixConfig([1], budget=2))
    assert mixed_df.columns == documents_df.columns
    assert collect_multiset(mixed_df.select("doc_id", "text", "source")) == Counter(
        rows * 2
    )
    assert (
        allocate_copies(
            create_documents(spark, [], SCHEMA), queries.TRAINING_MIX
        ).count()
        == 0
    )


def test_mix_preserves_map_columns_for_skewed_source(spark):
    documents_df = create_documents(
        spark, [(n, "two words", "hot") for n in range(300)], SCHEMA
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        mixed_df = mix_documents(
            documents_df.withColumn("meta", F.expr("map('n', doc_id)")),
            MixConfig([1], budget=2),
        )
        assert collect_multiset(mixed_df.select("doc_id", "meta.n")) == Counter(
            {(n, n): 2 for n in range(300)}
        )


def test_query_meets_targets_within_tolerance_without_python_udfs(spark):
    mix_df = queries.source_mix(spark, data_folder("sf0.01"))
    totals = totals_by_source(mix_df)
    total_words = mix_df.agg(F.sum("size")).first()[0]
    assert sum(target for target, _ in totals.values()) == pytest.approx(
        1.5 * total_words
    )
    assert all(
        allocated == pytest.approx(target, rel=0.02)
        for target, allocated in totals.values()
    )
    assert mix_df.where("taken > 2 * size OR target > 2 * source_size").isEmpty()
    assert not any(
        keyword in physical_plan(mix_df) for keyword in ("Python", "Arrow", "Pandas")
    )
