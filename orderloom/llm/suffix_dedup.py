"""Exact substring deduplication: remove passages that occur earlier in the corpus, using sharded suffix indexes.

A *window* is a substring of the minimum match length. Its *seed* is its minimizer (the short substring with the
smallest hash), so equal windows have equal seeds and adjacent windows usually share one. A *segment* is a run of
consecutive windows with the same seed.

1. Count seeds across the corpus. A segment whose seed occurs once cannot be a duplicate, so it is not shuffled.
2. Deduplicate the remaining segments within each block of documents and shard them by seed. Segments with a very
   frequent seed are sharded per window instead, to avoid skew.
3. Stream each shard's segments through a `TieredSuffixIndex` in corpus order. Each batch gets a suffix array, which is
   merge-scanned against the existing levels and then added as a new level.
4. Shuffle the match positions back to their documents and remove the matched spans.

Hashes only determine the shard in which a window is compared. Duplicates are detected by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    is_run_start,
    slice_by_weight,
    ranges,
    mix64,
    iter_group_streams,
    utf8_bytes,
)
from orderloom.llm.blocks import Blocks, FrequencyLevelLookup, frequency_level
from orderloom.llm.suffix_index import TieredSuffixIndex
from orderloom.session import shuffle_partitions

MAX_SEED_BYTES = 24
SHARDS_PER_BLOCK = 2
SHARDS_PER_TASK = 2
BATCH_WINDOWS = 1 << 16
HOT_SEED_COUNT = 1 << 16
# `start` is an offset into the block's concatenated texts. A null `segment` marks a known duplicate within the block.
SEGMENT_SCHEMA = pa.schema(
    {
        "home": pa.int64(),
        "holder": pa.int64(),
        "start": pa.int64(),
        "windows": pa.int64(),
        "seed": pa.int64(),
        "segment": pa.binary(),
    }
)
CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)

# Compute seeds for this many windows at a time, so the working set fits in the CPU cache.
_STRIDE = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sort_in_corpus_order(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_seed_changes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the seed position changes, and the hash of each new seed."""
    seed_bytes = max(8, min(MAX_SEED_BYTES, length // 32 * 8))
    uint64_words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
    hashes = np.zeros(len(text) - seed_bytes + 1, np.uint64)
    for offset in range(0, seed_bytes, 8):
        hashes ^= hashes >> 32
        hashes += uint64_words[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    # Pack the position into the low bits, so ties for a window's minimum hash resolve to the leftmost one.
    position_mask = np.uint64((1 << (_STRIDE + length).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    seeds_per_window = length - seed_bytes + 1
    while step := min(covered, seeds_per_window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    changes = np.flatnonzero(is_run_start(minimizers))
    return changes, mix64(hashes[minimizers[changes] & position_mask])


def _find_seed_runs(
    text: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and seed of each run of windows that share a seed position within a document."""
    chunk_starts = range(0, len(text) - length + 1, _STRIDE)
    if not chunk_starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    per_chunk = [
        _find_seed_changes(text[start : start + _STRIDE + length - 1], length)
        for start in chunk_starts
    ]
    changes = np.concatenate(
        [
            start + positions
            for start, (positions, _) in zip(chunk_starts, per_chunk, strict=True)
        ]
    )
    seeds = np.concatenate([hashes for _, hashes in per_chunk])
    splits = np.sort(
        np.concatenate([changes, offsets, np.maximum(offsets - length + 1, 0)])
    )
    splits = splits[is_run_start(splits)]
    starts = splits[:-1]
    within_doc = starts + length <= offsets[offsets.searchsorted(starts, "right")]
    return (
        starts[within_doc],
        np.diff(splits)[within_doc],
        seeds[changes.searchsorted(starts[within_doc], "right") - 1],
    )


def _merge_adjacent_runs(
    starts: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge contiguous runs that have the same key."""
    is_new_run = is_run_start(keys)
    is_new_run[1:] |= starts[1:] != starts[:-1] + counts[:-1]
    return (
        starts[is_new_run],
        np.diff(lengths_to_offsets(counts)[np.append(is_new_run, True)]),
        keys[is_new_run],
    )


def _build_block_segments(
    block: pa.Table, levels_of: FrequencyLevelLookup, length: int, hot_count: int
) -> pa.Table:
    """Build the segment rows to shuffle from one block to the shards."""
    block = _sort_in_corpus_order(block)
    text, offsets = utf8_bytes(block["text"])
    content, seen, parts = text.tobytes(), set(), []

    def emit(
        starts: np.ndarray,
        counts: np.ndarray,
        seeds: np.ndarray | None,
        segments: list | None,
    ) -> None:
        doc_ids = block["doc_id"].take(offsets.searchsorted(starts, "right") - 1)
        block_ids = np.full(len(starts), block["block"][0].as_py())
        nulls = [None] * len(starts)
        columns = [
            block_ids,
            doc_ids,
            starts,
            counts,
            nulls if seeds is None else seeds.view(np.int64),
            segments or nulls,
        ]
        parts.append(pa.table(columns, SEGMENT_SCHEMA))

    def deduplicate(
        starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, list[bytes]]:
        """Emit segments already seen in this block as duplicates, and return the mask and bytes of the new ones."""
        is_new = np.zeros(len(starts), bool)
        segments = []
        ends = starts + counts + length - 1
        for i, (start, end) in enumerate(
            zip(starts.tolist(), ends.tolist(), strict=True)
        ):
            if (segment := content[start:end]) not in seen:
                seen.add(segment)
                segments.append(segment)
                is_new[i] = True
        emit(
            *_merge_adjacent_runs(starts[~is_new], counts[~is_new], is_new[~is_new])[
                :2
            ],
            None,
            None,
        )
        return is_new, segments

    starts, counts, seeds = _find_seed_runs(text, offsets, length)
    levels = levels_of(seeds)
    hot_seeds = seeds[levels > frequency_level(hot_count)]
    starts, counts, seeds = (values[levels > 0] for values in (starts, counts, seeds))
    merged_starts, counts, _ = _merge_adjacent_runs(
        starts, counts, seeds + (starts // _STRIDE).astype(np.uint64)
    )
    starts, seeds = merged_starts, seeds[starts.searchsorted(merged_starts)]
    is_hot = np.isin(seeds, hot_seeds)

    is_new, segments = deduplicate(starts[~is_hot], counts[~is_hot])
    emit(
        starts[~is_hot][is_new],
        counts[~is_hot][is_new],
        seeds[~is_hot][is_new],
        segments,
    )
    is_new, _ = deduplicate(starts[is_hot], counts[is_hot])
    window_starts = ranges(starts[is_hot][is_new], counts[is_hot][is_new])
    for batch_offset in range(0, len(window_starts), BATCH_WINDOWS):
        seen.clear()
        batch_starts = window_starts[batch_offset : batch_offset + BATCH_WINDOWS]
        is_new, segments = deduplicate(batch_starts, np.ones_like(batch_starts))
        emit(batch_starts[is_new], np.ones_like(batch_starts[is_new]), None, segments)
    return pa.concat_tables(parts)


def _partition_by_shard(segments: DataFrame, num_shards: int) -> DataFrame:
    """Partition segments by shard and sort each shard in corpus order.

    Shards are assigned to partitions round-robin, since hash partitioning would give some tasks several times their
    share. A larger corpus produces more tasks rather than longer ones.
    """
    fallback_key = F.when(
        F.col("segment").isNull(), F.xxhash64("home", "start")
    ).otherwise(F.xxhash64("segment"))
    num_partitions = max(
        shuffle_partitions(segments.sparkSession),
        math.ceil(num_shards / SHARDS_PER_TASK),
    )
    return (
        segments.withColumn(
            "shard", F.pmod(F.coalesce("seed", fallback_key), F.lit(num_shards))
        )
        .drop("seed")
        .repartitionById(num_partitions, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", F.asc_nulls_last("holder"), "home", "start")
    )


def _find_shard_matches(
    batches: Iterator[pa.RecordBatch], length: int, batch_windows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows already seen in their shard, as `home`, `start` and `windows`."""
    columns = ["home", "start", "windows"]
    for shard in iter_group_streams(batches, "shard"):
        index = TieredSuffixIndex(length)
        for batch in shard:
            yield batch.select(columns).filter(batch["segment"].is_null())
            batch = batch.filter(batch["segment"].is_valid())
            for chunk in slice_by_weight(batch["windows"].to_numpy(), batch_windows):
                block_ids, starts, counts = (
                    batch[name][chunk].to_numpy() for name in columns
                )
                is_duplicate = index.add(*utf8_bytes(batch["segment"][chunk]))
                positions = ranges(starts, counts)[is_duplicate]
                starts, counts, block_ids = _merge_adjacent_runs(
                    positions,
                    np.ones_like(positions),
                    np.repeat(block_ids, counts)[is_duplicate],
                )
                yield pa.record_batch([block_ids, starts, counts], names=columns)


def _remove_matched_spans(block: pa.Table, matches: pa.Table, length: int) -> pa.Table:
    block = _sort_in_corpus_order(block)
    text, offsets = utf8_bytes(block["text"])
    matches = matches.sort_by("start")
    starts = matches["start"].to_numpy()
    ends = starts + matches["windows"].to_numpy() + length - 1
    rows = offsets.searchsorted(starts, "right") - 1
    is_span_start = is_run_start(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    rows = rows[is_span_start]

    boundaries = [0, *np.column_stack([starts, ends]).ravel(), len(text)]
    cleaned_bytes = np.concatenate(
        [text[start:end] for start, end in list(pairwise(boundaries))[::2]]
    )
    span_offsets = rows.searchsorted(np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    cleaned_texts = binary_array(
        cleaned_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    columns = [
        block["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(span_offsets, spans),
        cleaned_texts,
    ]
    return pa.table(columns, CLEANED_SCHEMA)


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int | None = None,
    batch_windows: int = BATCH_WINDOWS,
    hot_seed_count: int = HOT_SEED_COUNT,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also starts earlier in the corpus, ordered by id and offset.

    Returns one row per input row, with `doc_id`, `n_bytes`, the removed `spans` (maximal UTF-8 byte ranges, end
    exclusive) and the remaining bytes in `kept`. A span may end mid-character; use `make_valid_utf8` to convert `kept`
    to text. Matches may overlap, never cross documents, and are evaluated against the original input. The last three
    parameters only control partitioning and batching, and do not affect the result.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id are ordered by text, so a
    duplicate row counts as a later copy; rows with a null id sort last. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must be at least 8 bytes long")

    def extract_seeds(block: pa.Table) -> np.ndarray:
        return _find_seed_runs(
            *utf8_bytes(_sort_in_corpus_order(block)["text"]), min_bytes
        )[2]

    def remove_spans(block: pa.Table, matches: pa.Table) -> pa.Table:
        return _remove_matched_spans(block, matches, min_bytes)

    blocks = Blocks.deal(documents, id_column, text_column, block_bytes)
    build_segments = partial(
        _build_block_segments, length=min_bytes, hot_count=hot_seed_count
    )
    segments = blocks.with_frequencies(
        extract_seeds, build_segments, from_arrow_schema(SEGMENT_SCHEMA)
    )
    find_matches = partial(
        _find_shard_matches, length=min_bytes, batch_windows=batch_windows
    )
    sharded = _partition_by_shard(segments, blocks.count * SHARDS_PER_BLOCK)
    matches = sharded.mapInArrow(find_matches, "home long, start long, windows long")
    return (
        blocks.rows.groupBy("block")
        .cogroup(matches.groupBy("home"))
        .applyInArrow(remove_spans, from_arrow_schema(CLEANED_SCHEMA))
    )
