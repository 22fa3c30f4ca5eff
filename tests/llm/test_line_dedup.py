"""Tests that duplicate lines are kept only in the first document that contains them."""

import random
from collections import Counter

import pytest

from orderloom.llm import queries
from orderloom.llm.line_dedup import dedup_lines, keep_bitmaps
from orderloom.sql_definitions import sql_definition
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    collect_multiset,
    data_folder,
    physical_plan,
    collect_rows,
    settings,
)


def test_dedup_rules_match_hand_computed_results(spark):
    cases = [
        (1, "Shared line one\nshort\nShared line one\nÉcole normale", None),
        (
            2,
            " SHARED line one\t\r\nshort\nécole normale\nits own line\n",
            "short\nécole normale\nits own line\n",
        ),
        (3, "shared line one\nÉCOLE NORMALE", ""),
        (4, "ééééééééé\n\xa0shared line one", None),
        (5, "ééééééééé", None),
        (6, None, None),
        (7, "", None),
    ]
    deduped_rows = (
        dedup_lines(create_documents(spark, [case[:2] for case in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        text if expected is None else expected for _, text, expected in cases
    ]
    assert [row[2:] for row in deduped_rows] == [
        (4, 0),
        (5, 1),
        (2, 2),
        (2, 0),
        (1, 0),
        (1, 0),
        (1, 0),
    ]


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    rows = [
        (1, "first shared\nsecond shared"),
        (2, "a\nb\nfirst shared\nsecond shared\nc\nfirst shared\nd"),
        (3, "e"),
    ]
    assert collect_rows(
        keep_bitmaps(create_documents(spark, rows)).drop("variant")
    ) == [(2, 3, [2, 2, 1, 1])]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    line = "a line that is shared"
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (2, f"{line}\nx"),
        (2, f"{line}\nx"),
        (2, f"y\n{line}"),
    ]
    deduped_df = dedup_lines(with_conflicting_columns(create_documents(spark, rows)))
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(
        [*rows[:3], (2, "x"), (2, "x"), (2, "y")]
    )
    assert collect_rows(deduped_df.select(*CONFLICTING_COLUMNS).distinct()) == [
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    ]
    assert dedup_lines(deduped_df.limit(0)).columns == deduped_df.columns
    assert dedup_lines(create_documents(spark, [])).count() == 0


def test_removes_alternating_duplicate_lines_from_long_text(spark):
    unique_lines = [f"own line {number}" for number in range(100_000)]
    rows = [(1, "a shared line"), (2, "\na shared line\n".join(unique_lines))]
    assert dedup_lines(create_documents(spark, rows)).where(
        "doc_id = 2"
    ).first().text == "\n".join(unique_lines)


@pytest.mark.parametrize("changed", [{}, LARGE_SCALE_SETTINGS])
def test_query_matches_sql_on_skewed_lines(spark, tmp_path, changed):
    rng = random.Random(1)
    lines = (
        ["The very common line"] * 150
        + [f"line number {number}" for number in range(300)]
        + ["", "short"]
    )
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 8))))
        for doc_id in range(-300, 300)
    ]
    create_documents(spark, rows).coalesce(1).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    with settings(spark, changed):
        deduped_df = queries.repeated_lines(spark, str(tmp_path))
        assert_matches_sql(deduped_df, sql_definition("repeated_lines"), str(tmp_path))


def test_query_matches_sql_without_python_udfs(spark):
    deduped_df = queries.repeated_lines(spark, data_folder("sf0.001"))
    assert_matches_sql(
        deduped_df, sql_definition("repeated_lines"), data_folder("sf0.001")
    )
    assert not any(
        keyword in physical_plan(deduped_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
