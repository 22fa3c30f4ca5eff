"""Process a corpus in blocks of documents, giving each block the corpus-wide frequencies of its hashes.

Each block pre-aggregates its hashes, sends each distinct hash and its local count to the bucket that owns the hash,
and receives one byte per hash. This limits skew: even a hash found in a third of all documents adds only one entry per
block to its bucket. Each block-to-bucket request is packed into one row, at about four bytes per hash. Block size grows
with the square root of the corpus size, up to a memory limit, to amortise the per-row overhead.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import binary_array, distinct_counts, is_run_start, utf8_bytes
from orderloom.llm.runtime import ship_library
from orderloom.session import shuffle_partitions

MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20
# Target number of input text bytes whose hashes are packed into one shuffle row.
TEXT_BYTES_PER_ROW = 128
# To maintain parallelism, a small corpus is split into smaller blocks, down to this fraction of the target size.
MIN_BLOCK_FRACTION = 1 / 16
LEVELS_PER_DOUBLING = 3
MAX_LEVEL = 127

FrequencyLevelLookup = Callable[[np.ndarray], np.ndarray]


def frequency_level(counts: np.ndarray | int) -> np.ndarray:
    """Quantise counts to a 7-bit logarithmic scale. Only a count of 1 maps to level 0."""
    return np.minimum(np.ceil(LEVELS_PER_DOUBLING * np.log2(counts)), MAX_LEVEL).astype(
        np.uint8
    )


def _build_frequency_requests(
    block_id: int, hashes: np.ndarray, num_buckets: int
) -> pa.Table:
    """Build one request row per bucket. A hash's high 32 bits select the bucket; its low 32 bits are the key within it."""
    distinct_hashes, counts = distinct_counts(hashes)
    bucket_ids = ((distinct_hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.int64
    )
    offsets = np.append(np.flatnonzero(is_run_start(bucket_ids)), len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "asker": np.full(len(offsets) - 1, block_id),
            "hashes": binary_array(distinct_hashes.astype(np.uint32), offsets * 4).cast(
                pa.binary()
            ),
            "counts": binary_array(counts.astype(np.uint32), offsets * 4).cast(
                pa.binary()
            ),
        }
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    hashes, offsets = utf8_bytes(requests["hashes"])
    hashes = hashes.view(np.uint32)
    counts = utf8_bytes(requests["counts"])[0].view(np.uint32)
    indexed_hashes = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    order = indexed_hashes.astype(np.uint32)
    is_new_hash = is_run_start(indexed_hashes >> 32)
    levels = np.empty(len(hashes), np.uint8)
    levels[order] = frequency_level(
        np.add.reduceat(counts[order], np.flatnonzero(is_new_hash))
    )[np.cumsum(is_new_hash) - 1]
    packed_levels = binary_array(levels, offsets // 4).cast(pa.binary())
    return pa.table(
        {
            "asker": requests["asker"],
            "bucket": requests["bucket"],
            "levels": packed_levels,
        }
    )


def _decode_frequency_levels(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    if not len(hashes):
        return np.zeros(0, np.uint8)
    order = np.argsort(hashes)
    levels = np.empty(len(hashes), np.uint8)
    levels[order] = utf8_bytes(responses.sort_by("bucket")["levels"])[0][
        np.cumsum(is_run_start(hashes[order])) - 1
    ]
    return levels


@dataclass(frozen=True)
class Blocks:
    """Rows of `block`, `doc_id` and `text`, hash-partitioned into `count` blocks. Rows with equal ids share a block."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(
        cls,
        documents: DataFrame,
        id_column: str,
        text_column: str,
        block_bytes: int | None,
    ) -> "Blocks":
        """Partition documents into blocks of about `block_bytes` of text. If None, derive the size from the corpus.

        A task needs roughly 30 times the block size in memory.
        """
        ship_library(documents.sparkSession)
        texts_df = documents.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(text_column).alias("text"),
        )
        total_bytes = (
            texts_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0]
            or 1
        )
        estimated_blocks = total_bytes / (
            block_bytes
            or np.clip(
                math.sqrt(total_bytes * TEXT_BYTES_PER_ROW),
                MIN_BLOCK_BYTES,
                MAX_BLOCK_BYTES,
            )
        )
        num_blocks = math.ceil(
            max(
                estimated_blocks,
                min(
                    shuffle_partitions(documents.sparkSession),
                    estimated_blocks / MIN_BLOCK_FRACTION,
                ),
            )
        )
        block_id = F.pmod(
            F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(num_blocks)
        )
        return cls(
            texts_df.select(block_id.alias("block"), "doc_id", "text"), num_blocks
        )

    def with_frequencies(
        self,
        hash_fn: Callable[[pa.Table], np.ndarray],
        process_fn: Callable[[pa.Table, FrequencyLevelLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the hashes returned by `hash_fn` across all blocks, then apply `process_fn` to each block.

        `process_fn` receives a lookup function that takes the same hashes, in any order, and returns the
        `frequency_level` of each. Equal hashes get the same level in every block. Collisions overestimate about one
        hash in thousands, but none is underestimated, so level 0 guarantees that a hash occurs only once.
        """
        num_buckets = self.count

        def build_requests(block: pa.Table) -> pa.Table:
            return _build_frequency_requests(
                block["block"][0].as_py(), hash_fn(block), num_buckets
            )

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return process_fn(
                block, lambda hashes: _decode_frequency_levels(hashes, responses)
            )

        blocks = self.rows.groupBy("block")
        requests_df = blocks.applyInArrow(
            build_requests, "bucket long, asker long, hashes binary, counts binary"
        )
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            _build_frequency_responses, "asker long, bucket long, levels binary"
        )
        return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
            process_block, schema
        )
