"""Count byte-level BPE tokens by applying merges with a heap and a linked list, without producing token ids."""

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_offsets, iter_text_slices
from orderloom.llm.byte_level import PieceCache, PreTokenizer, broadcast_tokenizer

# Sentinel for positions consumed by a merge and for both ends of a piece. It matches no merge rule.
_NO_TOKEN = -1


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest use code points from U+0100."""
    remapped = [
        byte for byte in range(0x100) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(0x100 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(0x100)
    }


class TokenCounter:
    """Counts tokens using a tokenizer's merge rules, caching the count for each piece."""

    def __init__(self, definition: dict):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        ]
        symbols = _byte_alphabet()
        self._merged = [
            symbols.setdefault(left + right, len(symbols)) for left, right in pairs
        ]
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(symbols) + 1)]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[symbols[left]][symbols[right]] = rank
        self._added = {
            token["content"].encode() for token in definition["added_tokens"]
        }
        self._splitter = PreTokenizer(self._added)
        self._counts = PieceCache(lambda pieces: map(self.count_piece, pieces))

    def count_piece(self, piece: bytes) -> int:
        """Count a piece's tokens as its bytes minus its merges. Merges apply lowest rank first, then leftmost first."""
        if piece in self._added:
            return 1
        ranks, num_tokens = self._ranks, len(piece)
        symbols = [_NO_TOKEN, *piece, _NO_TOKEN]
        next_index = list(range(1, num_tokens + 3))
        prev_index = list(range(-1, num_tokens + 1))
        heap = [
            (rank, left)
            for left in range(1, num_tokens)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged = symbols[left] = self._merged[rank]
            symbols[right] = _NO_TOKEN
            num_tokens -= 1
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            if (rank := ranks[symbols[before]].get(merged)) is not None:
                heappush(heap, (rank, before))
            if (rank := ranks[merged].get(symbols[after])) is not None:
                heappush(heap, (rank, left))
        return num_tokens

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        totals = np.zeros(len(texts), np.int64)
        for chunk in iter_text_slices(texts):
            pieces, offsets = self._splitter.split(texts[chunk])
            counts = np.array(self._counts(pieces.dictionary), np.int64)
            totals[chunk] = np.diff(
                lengths_to_offsets(counts[pieces.indices.to_numpy()])[offsets]
            )
        return totals


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(json.loads(definition))


def token_count(
    spark: SparkSession, text: Column, tokenizer_file: str | None = None
) -> Column:
    """Return a column of token counts that match the `tokenizers` library with no special tokens added.

    An added token in the text, such as `<|endoftext|>`, counts as one token. Null and empty texts have 0 tokens, and
    invalid UTF-8 bytes count as U+FFFD. A piece of n bytes takes O(n log n) time, even when it is very long.
    """
    definition = broadcast_tokenizer(spark, tokenizer_file)

    @F.arrow_udf("long")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _get_token_counter(definition.value)
        return (pa.array(counter.count_texts(texts)) for texts in batches)

    return token_count_udf(F.make_valid_utf8(text))


def count_tokens(
    documents: DataFrame, tokenizer_file: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `n_tokens` column (see `token_count`) without a shuffle.

    Rows are counted independently, so duplicate rows, nulls in other columns and empty input need no special handling.
    """
    return documents.withColumn(
        "n_tokens",
        token_count(documents.sparkSession, F.col(text_column), tokenizer_file),
    )
