"""Tests that sequence packing preserves every token ID, respects capacity and leaves little slack."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.packing import (
    Piece,
    pack_sequences,
    solve_subset_sum,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.corpus import create_documents, generated_rows, with_conflicting_columns
from tests.llm.test_token_counts import reference_token_ids
from tests.support import data_folder, physical_plan


def numbers(token_bytes: bytes) -> list[int]:
    return memoryview(token_bytes).cast("I").tolist()


def packed_lengths(lengths, capacity, max_slack, pool_size=100) -> list[list[int]]:
    documents = [
        Piece(row_id, row_id, length, 0, bytes(4 * length))
        for row_id, length in enumerate(lengths)
    ]
    return [
        [piece.length for piece in pieces]
        for pieces in pack_sequences(documents, capacity, max_slack, pool_size)
    ]


def assert_round_trip(pieces, rows, capacity):
    sequence_lengths = Counter()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert (piece.start, piece.length) == (len(token_ids), len(numbers(piece.ids)))
        token_ids += numbers(piece.ids)
    assert max(sequence_lengths.values()) <= capacity
    expected = [(doc_id, (*reference_token_ids(text), 0)) for doc_id, text in rows]
    assert Counter(
        (*key[1:], tuple(token_ids)) for key, token_ids in tokens_by_doc.items()
    ) == Counter((doc_id, len(token_ids), token_ids) for doc_id, token_ids in expected)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    candidates = product(*(range(count + 1) for count in length_counts.values()))
    totals = (sum(map(int.__mul__, length_counts, counts)) for counts in candidates)
    solution = solve_subset_sum(length_counts, capacity)
    assert all(count <= length_counts[length] for length, count in solution.items())
    assert sum(length * count for length, count in solution.items()) == max(
        total for total in totals if total <= capacity
    )


def test_prefers_exact_fit_over_greedy_packing():
    assert sorted(
        map(sorted, packed_lengths([5, 4, 3, 3, 3, 2], capacity=10, max_slack=10))
    ) == [[2, 3, 5], [3, 3, 4]]


@pytest.mark.parametrize(("max_slack", "sequences"), [(10, 10), (0, 6)])
def test_equal_length_documents_are_split_only_above_max_slack(max_slack, sequences):
    assert len(packed_lengths([6] * 10, capacity=10, max_slack=max_slack)) == sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_at_most_one_sequence_exceeds_max_slack(lengths):
    sequence_lengths = sorted(
        map(sum, packed_lengths(lengths, capacity=16, max_slack=1, pool_size=16))
    )
    assert sum(sequence_lengths) == sum(lengths)
    assert all(15 <= length <= 16 for length in sequence_lengths[1:])


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "long text " * 30_000),
        (4, "a<|endoftext|>b"),
        *[(5, "x y")] * 2,
    ]
    assert_round_trip(
        pack_documents(
            with_conflicting_columns(create_documents(spark, rows)), capacity=50
        ).collect(),
        rows,
        50,
    )
    assert pack_documents(create_documents(spark, [])).count() == 0


@pytest.mark.parametrize(("text", "padding"), [("a b c", []), ("a b c d", [7, 7, 7])])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    (sequence,) = build_padded_sequences(
        pack_documents(create_documents(spark, [(1, text)]), capacity=8), 8, pad_id=7
    ).collect()
    assert numbers(sequence.ids) == [*reference_token_ids(text), 0, *padding]


def test_query_packs_all_documents_densely_without_shuffle(spark):
    placements_df = queries.piece_placements(
        queries.read_corpus_table(spark, data_folder("sf0.001"))
    )
    pieces = placements_df.collect()
    assert_round_trip(pieces, generated_rows("documents", "doc_id", "text"), 1024)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    assert sum(piece.length for piece in pieces) > 0.99 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
    assert "Exchange" not in physical_plan(placements_df)
