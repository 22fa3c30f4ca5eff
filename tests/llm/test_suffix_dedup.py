"""Tests that suffix-array deduplication removes exactly the same bytes as a brute-force sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.suffix_dedup import (
    SHARDS_PER_TASK,
    _partition_by_shard,
    remove_repeated_substrings,
)
from orderloom.llm.suffix_index import TieredSuffixIndex
from tests.llm.corpus import (
    create_documents,
    apply_random_edits,
    generated_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import data_folder, collect_rows

SEGMENTS = st.lists(st.sampled_from(b"\0\0\0\0a\xff"), min_size=11, max_size=30).map(
    bytes
)


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    ):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append((doc_id, len(content), spans, kept_bytes))
    return results


def assert_matches_brute_force(documents_df, rows, length, **options):
    result_rows = remove_repeated_substrings(documents_df, length, **options).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(SEGMENTS, min_size=1, max_size=4), max_size=12))
def test_tiered_index_detects_all_repeats_with_logarithmic_level_count(batches):
    index, seen = TieredSuffixIndex(11), set()
    for segments in batches:
        expected = []
        for window in (
            segment[start : start + 11]
            for segment in segments
            for start in range(len(segment) - 10)
        ):
            expected.append(window in seen)
            seen.add(window)
        text = np.frombuffer(b"".join(segments), np.uint8)
        assert (
            index.add(text, lengths_to_offsets(list(map(len, segments)))).tolist()
            == expected
        )
        assert len(index.levels) <= len(seen).bit_length()
    windows_by_level = [
        [level.text[start : start + 11].tobytes() for start in level.suffixes]
        for level in index.levels.values()
    ]
    assert all(windows == sorted(windows) for windows in windows_by_level)
    assert sorted(sum(windows_by_level, [])) == sorted(seen)


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (100, {}),
        (100, {"block_bytes": 5000, "batch_windows": 200, "hot_seed_count": 8}),
        (13, {"block_bytes": 20_000, "batch_windows": 50}),
    ],
)
def test_duplicates_and_shared_passages_match_brute_force(spark, length, options):
    rng = random.Random(length)
    base = random_words(rng, 200)
    passage = random_words(rng, 40)
    texts = [base] * 10 + [apply_random_edits(rng, base, 6) for _ in range(20)]
    for _ in range(60):
        texts.append(
            random_words(rng, 20)
            + passage[: rng.randint(10, 40)]
            + random_words(rng, 20)
        )
    texts += [rng.choices(["ab"] * 30 + ["c"], k=150) for _ in range(10)]
    rows = list(
        zip(rng.sample(range(-200, 200), len(texts)), map(" ".join, texts), strict=True)
    )
    assert_matches_brute_force(create_documents(spark, rows), rows, length, **options)


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(5)
    text_a, text_b, text_c, long_text = (
        "".join(rng.choices("abcdefgh", k=count)) for count in (100, 120, 150, 150_000)
    )
    texts = [None, "", text_a, text_a, text_a[:99], text_b[:60], text_b[60:], text_b]
    texts += ["z" * 101, "y" * 70_000, "é" * 60 + "\0" * 110]
    rows = [
        *enumerate(texts),
        (20, text_c),
        (20, text_c),
        (None, text_c),
        (30, long_text + long_text[30_000:100_000]),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(create_documents(spark, rows)), rows, 100
    )
    assert_matches_brute_force(create_documents(spark, [(1, None)]), [(1, None)], 100)
    assert remove_repeated_substrings(create_documents(spark, [])).count() == 0


def test_partitioning_balances_shards_without_splitting_them(spark):
    segments_df = spark.range(3000).selectExpr(
        "xxhash64(id) seed", "0L home", "id holder", "id start", "X'61' segment"
    )
    assignments = collect_rows(
        _partition_by_shard(segments_df, 60).select("shard", F.spark_partition_id())
    )
    assert sorted(shard for shard, _ in set(assignments)) == list(range(60))
    assert set(
        Counter(partition_id for _, partition_id in set(assignments)).values()
    ) == {SHARDS_PER_TASK}


def test_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(
            generated_rows("documents", "doc_id", "text"), 100
        )
    ]
    assert (
        sorted(collect_rows(queries.repeated_passages(spark, data_folder("sf0.001"))))
        == expected
    )
