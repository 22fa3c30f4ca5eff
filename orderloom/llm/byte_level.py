"""Split texts into pre-tokens, the units within which byte-level BPE applies merges, and cache per-pre-token results."""

import json
import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm.arrays import (
    ArrowColumn,
    binary_array,
    is_run_start,
    ranges,
    utf8_bytes,
)
from orderloom.llm.runtime import ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Per-worker cache limits: the maximum number of pre-tokens and the maximum length of each in bytes.
CACHED_PIECES = 400_000
CACHED_PIECE_BYTES = 64
# Suffixes that the byte-level split pattern groups with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    """Validate and broadcast a byte-level BPE tokenizer's JSON. Defaults to `DEFAULT_TOKENIZER` in $TOKENIZER_DIR."""
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ship_library(spark)
    return spark.sparkContext.broadcast(tokenizer_json)


class PreTokenizer:
    """Vectorised pre-tokenizer that produces exactly the same splits as the `tokenizers` library.

    A pre-token is an added token, a contraction, a run of whitespace, or a run of letters, numbers or other
    characters with an optional leading space. Character classes are determined by probing the library, so both
    use the same Unicode version.
    """

    def __init__(self, added_tokens: Iterable[bytes]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._kinds_of(np.arange(0x100))

    def split(self, texts: ArrowColumn) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens of all texts and each text's offsets into that array."""
        data, text_offsets = utf8_bytes(texts)
        added_spans = self._added_spans(data, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[added_spans] = True

        char_classes = self._byte_kinds(data)
        is_pretoken_start = is_hard_boundary | np.append(
            is_run_start(char_classes), True
        )
        # Split off the last character of a whitespace run; an ASCII space becomes the prefix of the next pre-token.
        is_space = char_classes == _SPACE
        last_space_indices = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        )
        is_pretoken_start[last_space_indices + 1] = data[last_space_indices] != ord(" ")
        for _ in range(2):
            last_space_indices -= data[last_space_indices] >> 6 == 0b10
        is_pretoken_start[last_space_indices] = True
        _mark_contractions(data, is_hard_boundary, is_pretoken_start)
        is_pretoken_start[
            ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
        ] = False

        pretoken_offsets = np.flatnonzero(is_pretoken_start)
        return binary_array(
            data, pretoken_offsets
        ).dictionary_encode(), np.searchsorted(pretoken_offsets, text_offsets)

    def _added_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        text_spans = (
            zip(text_offsets[:-1], text_offsets[1:], strict=True) if self._added else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._added.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}.items()
            matches = (
                char_class
                for probe, char_class in probes
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_points]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""
        char_classes = self._kinds[data]
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_classes[non_ascii_indices] = self._kinds_of(code_points)[
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return char_classes


def _mark_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_pretoken_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_pretoken_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_pretoken_start[matches + 1] = False
        is_pretoken_start[matches + 1 + len(suffix)] = True


class PieceCache:
    """Bounded cache of per-pre-token results that passes only cache misses to `compute`."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable]):
        self._compute = compute
        self._known: dict[bytes, object] = {}

    def __call__(self, pretokens: pa.Array) -> list:
        pretokens = pretokens.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, pretokens))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices,
            self._compute([pretokens[i] for i in miss_indices]),
            strict=True,
        ):
            results[i] = result
            if len(pretokens[i]) <= CACHED_PIECE_BYTES:
                self._known[pretokens[i]] = result
        if len(self._known) > CACHED_PIECES:
            # Evict the newest entries first, since frequent pre-tokens tend to be cached early.
            for _ in range(len(self._known) - CACHED_PIECES * 3 // 4):
                self._known.popitem()
        return results
