"""Tests that token counts and encodings match the tokenizers library."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import byte_level, queries
from orderloom.llm.packing import Encoder
from orderloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents,
    generated_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, data_folder, physical_plan

TOKENIZER_JSON = Path(
    os.environ["TOKENIZER_DIR"], byte_level.DEFAULT_TOKENIZER
).read_text(encoding="utf-8")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
COUNTER = TokenCounter(json.loads(TOKENIZER_JSON))
ENCODER = Encoder(TOKENIZER_JSON)
CHARACTERS = " \n\t\r'stmdaA1.!é٣漢😀\x00\x1c\x85\xa0\u0301\u2003"
FRAGMENTS = [*CHARACTERS, "  ", "re", "ve", "ll", "<|endoftext|>", "<|end", "|>"]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
def test_counts_and_encodings_match_reference_tokenizer(texts):
    column = pa.array(texts, pa.string())
    expected = [reference_token_ids(text) for text in texts]
    assert COUNTER.count_texts(column).tolist() == list(map(len, expected))
    assert [
        memoryview(token_bytes).cast("I").tolist()
        for token_bytes in ENCODER.encode(column)
    ] == expected


def test_full_cache_evicts_entries_and_returns_correct_results(monkeypatch):
    monkeypatch.setattr(byte_level, "CACHED_PIECES", 4)
    miss_counts = []
    cache = byte_level.PieceCache(
        lambda pieces: miss_counts.append(len(pieces)) or map(len, pieces)
    )
    pieces = pa.array([b"x" * length for length in range(1, 8)])
    assert cache(pieces) == cache(pieces) == [1, 2, 3, 4, 5, 6, 7]
    assert miss_counts == [7, 4]


def test_edge_case_rows_are_counted_independently(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (3, "a" * 200_000),
        (4, "one two " * 100_000),
        (5, "x"),
        (5, "x"),
    ]
    counts_df = count_tokens(with_conflicting_columns(create_documents(spark, rows)))
    assert counts_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_tokens"]
    assert sorted(
        collect_multiset(counts_df.select("doc_id", "n_tokens")).elements(), key=str
    ) == sorted(
        ((doc_id, len(reference_token_ids(text))) for doc_id, text in rows), key=str
    )
    assert count_tokens(counts_df).columns == counts_df.columns
    assert count_tokens(create_documents(spark, [])).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(malformed_df).select("n_tokens").first()[0] == len(
        reference_token_ids("a\ufffdb")
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


def test_query_counts_tokens_in_all_documents_without_shuffle(spark):
    counts_df = queries.document_token_counts(spark, data_folder("sf0.001"))
    rows = generated_rows("documents", "doc_id", "text")
    expected_sizes = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in rows
    ]
    assert sorted(collect_multiset(counts_df)) == sorted(
        (*row, row[2] > 1024) for row in expected_sizes
    )
    assert "Exchange" not in physical_plan(counts_df)
