"""Interpolated Kneser-Ney trigram models for toxic and ordinary text that back off to shared continuation counts.

Counts are computed over words and then aggregated by symbol. A word in the vocabulary has its own symbol; any other
word maps to its stem or to the out-of-vocabulary symbol. The discount is still applied per word n-gram, so a model
smooths as much as it would with every word in its vocabulary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import is_run_start

CLASSES = ("toxic", "ordinary")
# Padding token that precedes the first word of a text.
START_TOKEN = ""
STEM_LENGTHS = (3, 4, 5, 6)
# An n-gram is packed into one integer with this many bits per symbol and the last symbol in the lowest bits.
SYMBOL_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """The words (including `START_TOKEN`) and stems that have their own symbols. Symbol 0 is out-of-vocabulary."""

    words: pa.Array
    stems: pa.Array

    def __len__(self) -> int:
        return 1 + len(self.words) + len(self.stems)

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol, falling back to its longest known stem and then to 0."""
        stem_indices = (
            pc.index_in(pc.utf8_slice_codeunits(words, 0, length), self.stems)
            for length in STEM_LENGTHS[::-1]
        )
        indices = pc.coalesce(
            pc.index_in(words, self.words),
            pc.add(pc.coalesce(*stem_indices), len(self.words)),
        )
        return indices.fill_null(-1).to_numpy() + 1


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = keys.searchsorted(query_keys)
    return np.where(
        np.append(keys, -1)[indices] == query_keys,
        np.append(values, default)[indices],
        default,
    )


@dataclass(frozen=True)
class Order:
    """One model order: discounted n-gram probabilities (`shares`) and per-context backoff weights (`leftovers`)."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def estimate(
        cls, count_table: pa.Table, class_name: str, discount: float
    ) -> "Order":
        """Estimate one order from each symbol `gram`'s count and number of distinct word n-grams in the given class."""
        count_table = count_table.filter(pc.field(class_name) > 0).sort_by("gram")
        ngrams, counts, distinct_counts = (
            count_table[name].to_numpy()
            for name in ("gram", class_name, f"{class_name}_kinds")
        )
        is_context_start = is_run_start(ngrams >> SYMBOL_BITS)
        context_ids = np.cumsum(is_context_start) - 1
        context_totals = np.bincount(context_ids, counts)
        discounted_probs = (counts - discount * distinct_counts) / context_totals[
            context_ids
        ]
        return cls(
            ngrams,
            discounted_probs,
            ngrams[is_context_start] >> SYMBOL_BITS,
            discount * np.bincount(context_ids, distinct_counts) / context_totals,
        )

    def probability(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Interpolate with the next lower order, backing off to it entirely for unseen contexts."""
        backoff_weights = _lookup_values(
            self.contexts, self.leftovers, ngrams >> SYMBOL_BITS, 1.0
        )
        return (
            _lookup_values(self.grams, self.shares, ngrams, 0.0)
            + backoff_weights * lower_order_probs
        )


@dataclass(frozen=True)
class ClassModels:
    """Per-class model orders, lowest first, that back off to a `shared` symbol distribution pooled over both classes.

    An n-gram unseen in one class therefore keeps a probability there proportional to its use in the other, so its
    log-likelihood ratio stays finite.
    """

    vocabulary: Vocabulary
    toxic: Sequence[Order]
    ordinary: Sequence[Order]
    shared: np.ndarray

    @classmethod
    def estimate(
        cls, vocabulary: Vocabulary, count_tables: Sequence[pa.Table], discount: float
    ) -> "ClassModels":
        """Estimate both models from per-order tables: raw counts for the highest order, continuation counts below."""
        pooled_counts = (
            count_tables[0]["toxic"].to_numpy() + count_tables[0]["ordinary"].to_numpy()
        )
        smoothed_counts = 1 + np.bincount(
            count_tables[0]["gram"].to_numpy(), pooled_counts, len(vocabulary)
        )
        orders = (
            [Order.estimate(table, class_name, discount) for table in count_tables]
            for class_name in CLASSES
        )
        return cls(vocabulary, *orders, smoothed_counts / smoothed_counts.sum())

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield P(last symbol | context) for each n-gram, under the toxic model and then the ordinary model."""
        for orders in (self.toxic, self.ordinary):
            probs = self.shared[ngrams % (1 << SYMBOL_BITS)]
            for length, order in enumerate(orders, 1):
                probs = order.probability(ngrams % (1 << length * SYMBOL_BITS), probs)
            yield probs
