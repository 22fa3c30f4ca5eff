"""An incremental index of byte strings, stored as size-tiered suffix arrays (the Bentley-Saxe logarithmic method)."""

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets, is_run_start, ranges


class SuffixArray:
    """A sparse suffix array, sorted and deduplicated on the first `depth` bytes of each suffix.

    `heads` caches each suffix's first eight bytes as an integer, so most comparisons do not need to read the text.
    """

    def __init__(
        self, text: np.ndarray, depth: int, suffixes: np.ndarray, heads: np.ndarray
    ):
        self.text = text
        self.depth = depth
        self.suffixes = suffixes
        self.heads = heads
        self.windows = _sliding_windows(text, depth)

    @classmethod
    def build(cls, text: np.ndarray, depth: int, starts: np.ndarray) -> "SuffixArray":
        """Sort the suffixes at `starts`, keeping the first occurrence of each distinct `depth`-byte prefix."""
        windows = _sliding_windows(text, depth)
        heads = (
            _sliding_windows(text, min(depth, 8))[starts]
            .astype("S8")
            .view(">u8")
            .astype(np.uint64)
        )
        order = np.argsort(heads)
        suffixes, heads = starts[order], heads[order]
        is_first = is_run_start(heads)
        tied_indices = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        tied_suffixes = np.sort(suffixes[tied_indices])
        prefixes = windows[tied_suffixes]
        order = np.argsort(prefixes, kind="stable")
        suffixes[tied_indices] = tied_suffixes[order]
        is_first[tied_indices] = is_run_start(prefixes[order])
        return cls(text, depth, suffixes[is_first], heads[is_first])

    def scan(self, other: "SuffixArray") -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion position of each suffix of `other`, and whether its `depth`-byte prefix is present.

        Both arrays are sorted, so the heads are aligned in one pass. Only ties need a binary search on the text.
        """
        low, high = (
            self.heads.searchsorted(other.heads, side) for side in ("left", "right")
        )
        matched = np.zeros(len(low), bool)
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            pivots = self.windows[self.suffixes[middle]]
            queries = other.windows[other.suffixes[pending]]
            is_equal = pivots == queries
            is_less = pivots < queries
            matched[pending] = is_equal
            low[pending[is_less]] = middle[is_less] + 1
            high[pending[~is_less]] = middle[~is_less]
            pending = pending[~is_equal & (low[pending] < high[pending])]
        return low, matched

    def without(self, drop_mask: np.ndarray) -> "SuffixArray":
        return SuffixArray(
            self.text, self.depth, self.suffixes[~drop_mask], self.heads[~drop_mask]
        )

    def trimmed(self, offsets: np.ndarray) -> "SuffixArray":
        """Return a compacted copy without the text segments, delimited by `offsets`, in which no suffix starts."""
        segment_ids = offsets.searchsorted(self.suffixes, "right") - 1
        lengths = np.diff(offsets)
        is_used = np.bincount(segment_ids, minlength=len(lengths)) > 0
        shifts = lengths_to_offsets(np.where(is_used, 0, lengths))[segment_ids]
        return SuffixArray(
            self.text[np.repeat(is_used, lengths)],
            self.depth,
            self.suffixes - shifts,
            self.heads,
        )

    def merged(self, other: "SuffixArray") -> "SuffixArray":
        """Merge two arrays into one over their concatenated texts. They must have no indexed string in common."""
        positions, _ = self.scan(other)
        suffixes = np.insert(self.suffixes, positions, other.suffixes + len(self.text))
        text = np.concatenate([self.text, other.text])
        return SuffixArray(
            text, self.depth, suffixes, np.insert(self.heads, positions, other.heads)
        )


def _sliding_windows(text: np.ndarray, width: int) -> np.ndarray:
    """Return a view of every `width`-byte window of the text, as byte strings."""
    return np.ndarray(max(len(text) - width + 1, 0), f"S{width}", text, strides=(1,))


class TieredSuffixIndex:
    """An index of `depth`-byte strings, with at most one suffix array per power-of-two size tier.

    A lookup therefore scans O(log n) levels, and each suffix is merged O(log n) times. Only first occurrences are
    stored, so memory scales with the amount of distinct text regardless of duplication.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: dict[int, SuffixArray] = {}

    def add(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Index a batch of segments and return a mask, in input order, of the windows that were already seen."""
        starts = ranges(offsets[:-1], np.diff(offsets) - self.depth + 1)
        unseen = SuffixArray.build(text, self.depth, starts)
        for tier in sorted(self.levels, reverse=True):
            unseen = unseen.without(self.levels[tier].scan(unseen)[1])
        is_duplicate = np.ones(len(text), bool)
        is_duplicate[unseen.suffixes] = False

        if len(unseen.suffixes):
            level = unseen.trimmed(offsets)
            while (tier := len(level.suffixes).bit_length()) in self.levels:
                level = self.levels.pop(tier).merged(level)
            self.levels[tier] = level
        return is_duplicate[starts]
