"""Pack tokenised documents into training sequences using the minimum bin slack heuristic."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from orderloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    iter_text_slices,
    utf8_bytes,
)
from orderloom.llm.byte_level import PieceCache, PreTokenizer, broadcast_tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
# Row and sequence ids use this many low bits for a per-task counter, and the high bits for the partition id.
_PARTITION_OFFSET_BITS = 33
_OUTPUT_BATCH_TOKENS = 1 << 20


class Piece(NamedTuple):
    """A contiguous span of token ids from one input row."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize],
        )


def solve_subset_sum(
    counts_by_length: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return how many of the available items of each length best fill `capacity` without exceeding it.

    Bit s of `reachable` is set if a subset of the items processed so far sums to s. Longer items are tried first and
    the search stops at the first exact fit, which leaves shorter items for later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (length for length in counts_by_length if length <= capacity), reverse=True
    ):
        steps.append((length, reachable))
        for _ in range(min(counts_by_length[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected_counts = {}
    for length, reachable_before in reversed(steps):
        while not reachable_before >> total & 1:
            total -= length
            selected_counts[length] = selected_counts.get(length, 0) + 1
    return selected_counts


class _PiecePool:
    """Buffer of pending pieces shorter than a full sequence, grouped by length."""

    def __init__(self, capacity: int, max_slack: int):
        self._capacity = capacity
        self._max_slack = max_slack
        self._waiting: dict[int, list[Piece]] = defaultdict(list)
        self._counts: dict[int, int] = {}
        self.size = 0

    def add(self, piece: Piece) -> None:
        self._waiting[piece.length].append(piece)
        self._counts[piece.length] = len(self._waiting[piece.length])
        self.size += 1

    def _take(self, length: int) -> Piece:
        self.size -= 1
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._counts[length]
        return self._waiting[length].pop()

    def next_sequence(self) -> list[Piece]:
        """Pop the longest piece and the best-fitting subset, splitting one more if the slack exceeds `max_slack`."""
        pieces = [self._take(max(self._counts))]
        selected_counts = solve_subset_sum(
            self._counts, self._capacity - pieces[0].length
        )
        pieces += [
            self._take(length)
            for length, num_pieces in selected_counts.items()
            for _ in range(num_pieces)
        ]
        slack = self._capacity - sum(piece.length for piece in pieces)
        if slack > self._max_slack and self.size:
            filler = self._take(min(self._counts))
            pieces.append(filler.part(0, slack))
            self.add(filler.part(slack, filler.length))
        return pieces


def pack_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_size: int
) -> Iterator[list[Piece]]:
    """Split each document into full sequences and bin-pack the remainders using a bounded pool."""
    pool = _PiecePool(capacity, max_slack)
    for document in documents:
        remainder_start = document.length - document.length % capacity
        for start in range(0, remainder_start, capacity):
            yield [document.part(start, start + capacity)]
        if remainder_start < document.length:
            pool.add(document.part(remainder_start, document.length))
        if pool.size >= pool_size:
            yield pool.next_sequence()
    while pool.size:
        yield pool.next_sequence()


class Encoder:
    """Caching text encoder that calls the `tokenizers` library only for pieces of text that are not cached."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._splitter = PreTokenizer(added_tokens.values())
        self._ids = PieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: list[bytes]) -> np.ndarray:
        words = [piece.decode() for piece in pieces]
        batches = [words[start : start + 1024] for start in range(0, len(words), 1024)]
        encodings = self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(
            [token_id for encoding in encodings for token_id in encoding.ids], ID_TYPE
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, pieces))),
        )
        return binary_array(ids, offsets * ID_TYPE.itemsize).to_numpy(
            zero_copy_only=False
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text as bytes."""
        for text_slice in iter_text_slices(texts):
            pieces, offsets = self._splitter.split(texts[text_slice])
            ids, id_offsets = utf8_bytes(
                pa.array(self._ids(pieces.dictionary), pa.large_binary()).take(
                    pieces.indices
                )
            )
            yield from binary_array(ids, id_offsets[offsets]).to_pylist()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _iter_placements(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            yield *piece, piece.length, sequence_id, offset
            offset += piece.length


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 8,
    pool_size: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append the EOS token `end_id`, and pack all tokens into sequences of at most `capacity`.

    Returns one row per piece: `doc_id`, `row_id` (unique per input row), `doc_tokens`, the piece's `start` in its
    document, its `ids` and `length`, its `sequence_id`, and its `offset` in that sequence. Sequence ids are unique but
    not consecutive.

    Each document is first split into full sequences. The remainder is buffered in a pool of up to `pool_size` pieces.
    Each packed sequence takes the longest piece in the pool, then the subset that minimises slack. Another piece is
    split to fill the gap only if the slack exceeds `max_slack`; set `max_slack` to `capacity` to disable these splits.

    Each task packs its own partition in id order, so there is no shuffle and task retries produce the same sequences.
    Only the last sequence of a task can have more than `max_slack` slack.

    Null or empty text is encoded as just `end_id`. Duplicate rows and rows with a null id are all packed, and are
    distinguished by `row_id`. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()

    def encode_batches(
        batches: Iterator[pa.RecordBatch], row_ids: Iterator[int]
    ) -> Iterator[Piece]:
        for batch in batches:
            encoded = _get_encoder(tokenizer_broadcast.value).encode(batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                yield Piece(
                    doc_id,
                    next(row_ids),
                    len(ids) // ID_TYPE.itemsize + 1,
                    0,
                    ids + eos_bytes,
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _PARTITION_OFFSET_BITS
        sequences = pack_sequences(
            encode_batches(batches, count(first_id)),
            capacity,
            max_slack,
            max(pool_size, capacity),
        )
        rows = _iter_placements(sequences, first_id)
        while batch_rows := list(islice(rows, _OUTPUT_BATCH_TOKENS // capacity + 1)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows, strict=True))), PIECE_SCHEMA
            )

    texts = documents.select(
        F.col(id_column).cast("long"), F.make_valid_utf8(text_column)
    ).toDF("doc_id", "text")
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens` and `ids`, padded unless `n_tokens` is a power of two."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = F.rpad(
        "ids", capacity * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )
