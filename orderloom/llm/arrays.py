"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Texts are worked on in portions of about this many bytes, which bounds the temporary arrays.
TEXT_BATCH_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over all bits, one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, `counts` of them, in one array."""
    bounds = lengths_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    firsts = np.flatnonzero(is_run_start(values))
    return values[firsts], np.diff(firsts, append=len(values))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most `limit` plus their last item."""
    firsts = np.flatnonzero(is_run_start(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(weights)])
    )


def iter_text_slices(texts: ArrowColumn) -> Iterator[slice]:
    """Slices of whole texts that are worked on together. Afterwards a worker, which may then idle, returns memory."""
    yield from slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), TEXT_BATCH_BYTES
    )
    pa.default_memory_pool().release_unused()


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """The column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def utf8_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each text in them. A null text is empty."""
    texts = to_contiguous_array(texts.cast(pa.large_binary())).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of `data` between consecutive bounds, as binary values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_words(texts: ArrowColumn) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of all texts, and how many each text has."""
    lists = pc.ascii_split_whitespace(to_contiguous_array(texts).fill_null(""))
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(filled)[lists.offsets.to_numpy()])
    return words.filter(filled).dictionary_encode(), counts


def iter_group_streams(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """For batches that are sorted by integer `keys`, each group's rows as a stream of batches."""

    def stretches() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            firsts = np.flatnonzero(
                np.any([is_run_start(column) for column in columns], axis=0)
            )
            for start, stop in pairwise([*firsts.tolist(), len(batch)]):
                yield tuple(column[start] for column in columns), batch[start:stop]

    for _, group in groupby(stretches(), key=lambda stretch: stretch[0]):
        yield (batch for _, batch in group)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Like `streamed_groups`, with each group in one batch. For groups of a bounded size."""
    for group in iter_group_streams(batches, *keys):
        parts = list(group)
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)
