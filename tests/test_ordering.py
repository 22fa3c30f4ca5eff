"""Tests for row numbering, running totals, rankings, group modes and stratified sampling."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators.groups import group_mode, stratified_sample
from orderloom.operators.ordering import (
    estimate_range_bounds,
    number_rows,
    running_totals,
    top_rows,
    top_rows_per_group,
)
from orderloom.sources.tables import create_small_dataframe
from tests.support import (
    LARGE_SCALE_SETTINGS,
    collect_multiset,
    physical_plan,
    collect_rows,
    settings,
)


@pytest.mark.parametrize("ranges", [8, 9, 10])
def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark, ranges):
    df = spark.range(5000, numPartitions=7).select(F.xxhash64("id").alias("value"))
    with settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": str(ranges)}
    ):
        numbered_df = number_rows(df, "key", [F.desc("value")], after=40)
    assert len(numbered_df.inputFiles()) == ranges
    assert sorted(collect_rows(numbered_df)) == list(
        enumerate(sorted((v for (v,) in collect_rows(df)), reverse=True), start=41)
    )


def test_number_rows_splits_skewed_key_across_partitions(spark):
    df = spark.range(8000, numPartitions=16).select(
        F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id")).alias("v")
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        numbered_df = number_rows(df, "key", ["v"])
    assert (
        max(
            size
            for _, size in collect_rows(
                numbered_df.groupBy(F.input_file_name()).count()
            )
        )
        < 2000
    )
    assert sorted(
        key for key, value in collect_rows(numbered_df) if value == 5
    ) == list(range(3, 4004))


def test_explicit_range_bounds_partition_rows_without_changing_keys(spark):
    df = spark.range(5000, numPartitions=7).select(
        F.when(F.col("id") > 2, F.xxhash64("id")).alias("value"), "id"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        expected = collect_multiset(number_rows(df, "key", ["value", "id"]))
        balanced_df = number_rows(
            df, "key", ["value", "id"], bounds=estimate_range_bounds(df, F.col("value"))
        )
        skewed_df = number_rows(
            df, "key", ["value", "id"], bounds=[0, 1, 2**62, 2**62 + 1]
        )
        assert estimate_range_bounds(df, F.greatest("id", F.lit(2000))) == []
        assert estimate_range_bounds(df.filter("id < 0"), F.col("value")) == []
    assert collect_multiset(balanced_df) == collect_multiset(skewed_df) == expected
    assert (
        max(
            size
            for _, size in collect_rows(
                balanced_df.groupBy(F.input_file_name()).count()
            )
        )
        < 700
    )


@pytest.mark.parametrize("group_by", [["customer"], []])
def test_running_totals_match_window_functions(spark, group_by):
    id_col = F.col("id")
    df = spark.range(3000).select(
        F.when(id_col % 2 == 0, 17).when(id_col % 3 > 0, id_col % 40).alias("customer"),
        F.xxhash64(id_col).alias("moment"),
        (F.hash(id_col) / 1e8).cast("decimal(37,8)").alias("amount"),
    )
    window = Window.partitionBy(*group_by).orderBy("moment")
    expected_df = df.select(
        "*",
        *(f.over(window) for f in (F.row_number(), F.sum("amount"), F.lag("moment")))
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        totals_df = running_totals(
            df,
            group_by,
            ["moment"],
            "number",
            {"total": "amount"},
            {"previous": "moment"},
        )
        assert collect_multiset(totals_df) == collect_multiset(expected_df)


def test_rankings_break_ties_and_limit_before_shuffle(spark):
    df = create_small_dataframe(
        spark,
        [(1, "b", 5), (1, "a", 5), (1, "c", 9), (2, "d", 1)],
        "g int, name string, sales int",
    )
    order_by = [F.desc("sales"), "name"]
    assert collect_rows(top_rows(df, 2, order_by).select("position", "name")) == [
        (1, "c"),
        (2, "a"),
    ]
    per_group_df = top_rows_per_group(df.repartition(3), 2, ["g"], order_by)
    assert sorted(collect_rows(per_group_df.select("g", "position", "name"))) == [
        (1, 1, "c"),
        (1, 2, "a"),
        (2, 1, "d"),
    ]
    assert "row_number(), 2, Partial" in physical_plan(per_group_df)


def test_group_mode_breaks_ties_by_smallest_value_and_ignores_nulls(spark):
    values = {
        1: ["sql", "access"],
        2: ["sql", "sql", "access"],
        3: [None],
        4: [None, None, "sql"],
    }
    df = create_small_dataframe(
        spark,
        [(g, v) for g, group in values.items() for v in group],
        "g int, source string",
    )
    assert sorted(collect_rows(group_mode(df, ["g"], F.col("source")))) == [
        (1, "access", 1, 2),
        (2, "sql", 2, 3),
        (3, "mixed", 0, 1),
        (4, "sql", 1, 3),
    ]


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    df = spark.range(5030).select("id", (F.col("id") < 30).alias("rare"))
    sample = collect_rows(stratified_sample(df, ["rare"], ["id"], 200))
    assert Counter((rare, weight) for _, rare, weight in sample) == {
        (True, 1.0): 30,
        (False, 25.0): 200,
    }
    sampled_ids = sorted(row_id for row_id, rare, _ in sample if not rare)
    assert (
        max(
            abs(rank / 200 - (row_id - 30) / 5000)
            for rank, row_id in enumerate(sampled_ids)
        )
        < 0.12
    )
    assert collect_multiset(
        stratified_sample(df.repartition(5), ["rare"], ["id"], 200)
    ) == Counter(sample)
