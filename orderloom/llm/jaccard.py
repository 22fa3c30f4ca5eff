"""Exact Jaccard self-join on word n-grams using prefix filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection").

1. Count every n-gram across the corpus and sort each document's set by ascending frequency. Two similar sets must
   share an n-gram among their first few, their *prefixes*. N-grams that occur once sort first and cannot match, so
   only their count is kept, and a document whose prefix contains nothing else is pruned.
2. Group documents with identical sets into an equivalence class, represented by its smallest id.
3. Join the representatives on their prefix n-grams. A pair is considered only under its first common n-gram, must
   pass the length, positional and suffix filters, and is then verified once.

N-grams are compared by 56-bit hashes. The probability that a collision affects the overlap of two 20,000-word
documents is about one in 200 million.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import cells
from orderloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    ranges,
    mix64,
    split_words,
)
from orderloom.llm.blocks import Blocks, FrequencyLevelLookup
from orderloom.llm.runtime import join_document_results, freeing_shuffles, store
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import Lookup, look_up

# A set's chunk load is computed as if it had at least TYPICAL_SET_SIZE n-grams, capped at MAX_SET_LOAD of a chunk.
TYPICAL_SET_SIZE = 1024
MAX_SET_LOAD = 0.25
SUFFIX_PARTS = 128
LINK_SCHEMA = pa.schema(
    {"left_id": pa.int64(), "right_id": pa.int64(), "similarity": pa.float64()}
)

_HASH_BITS = 56


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is tokenized on ASCII whitespace and compared ignoring ASCII case. A text with fewer words forms one shingle;
    a null or blank text has no shingles and no links. Texts are never truncated. Rows that share an id form one
    document with the union of their shingles, and rows with a null id are ignored. Other columns are never read, and
    empty input produces empty results. `block_bytes` and `chunk_items` bound task memory without affecting the result.
    """

    words: int = 5
    threshold: float = 0.75
    id_column: str = "doc_id"
    text_column: str = "text"
    block_bytes: int | None = None
    chunk_items: int = cells.CHUNK_ITEMS

    def __post_init__(self):
        if self.words < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles`, `component_id` (smallest id in its component) and `class_id`.

        Pairs that are already connected are not verified, so cost is linear in the size of a near-duplicate group.
        """
        classes, sets, members = self._prepare(documents)
        oversized_cells = cells.crowded_cells(members)
        # First pass: compare members of an oversized cell only within their chunk and with the cell's leader.
        num_chunks = F.coalesce("chunks", F.lit(1)) if oversized_cells else F.lit(1)
        chunked = (
            look_up(members, Lookup(oversized_cells, ["cell"]))
            if oversized_cells
            else members
        )
        is_leader = F.col("id") == F.col("cell")
        chunk_ids = F.when(is_leader, F.sequence(F.lit(0), num_chunks - 1)).otherwise(
            F.array(cells.assign_chunk(num_chunks))
        )
        links = self._links(
            cells.assign_single_tiles(
                _as_singleton_groups(chunked), F.explode(chunk_ids)
            ),
            sets,
            spanning=True,
        )
        roots = _find_component_roots(links)
        if oversized_cells:
            # Second pass: compare pairs in oversized cells that are neither connected nor already compared.
            non_leaders = look_up(
                members.filter(~is_leader),
                Lookup(oversized_cells, ["cell"], "inner"),
                Lookup(roots, ["id"]),
            )
            non_leaders = non_leaders.withColumns(
                {
                    "group": F.coalesce("root", "id"),
                    "met": cells.assign_chunk(num_chunks),
                }
            )
            tiles = cells.replicate_to_tiles(
                store(non_leaders.drop("root", "chunks"), "crowded-members"),
                oversized_cells,
            )
            cross_chunk_links = self._links(tiles, sets, spanning=True)
            roots = (
                roots
                if cross_chunk_links.isEmpty()
                else _find_component_roots(links.union(cross_chunk_links))
            )
        classes_with_roots = look_up(
            classes, Lookup(roots.withColumnRenamed("id", "class_id"), ["class_id"])
        )
        return classes_with_roots.select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "class_id").alias("component_id"),
            "class_id",
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between classes (`left_id`, `right_id`, `similarity`) and each `doc_id`'s `class_id`."""
        classes, sets, members = self._prepare(documents)
        tiles = cells.replicate_to_tiles(
            _as_singleton_groups(members), cells.crowded_cells(members)
        )
        return self._links(tiles, sets, spanning=False), classes

    def keep_first(self, documents: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping rows with the smallest id in their component or a null id unchanged."""
        duplicate_ids = (
            self.components(documents)
            .filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        rows = documents.select(
            F.col(self.id_column).cast("long").alias("doc_id"),
            F.struct("*").alias("row"),
        )
        return join_document_results(
            rows, store(duplicate_ids, "near-duplicates"), ["doc_id"], "left_anti"
        ).select("row.*")

    def _prepare(self, documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the document classes, the frequency-ordered shingle sets, and the representatives' cell membership."""
        documents_with_id = documents.filter(F.col(self.id_column).isNotNull())
        ranked = Blocks.deal(
            documents_with_id, self.id_column, self.text_column, self.block_bytes
        ).with_frequencies(
            lambda block: shingle_sets(block, self.words)[1],
            partial(_rank_block_ngrams, words=self.words, ratio=self._ratio),
            "id long, size long, digest binary, prefix array<long>, suffix binary",
        )
        ranked = store(ranked, "shingle-sets")
        sets = ranked.filter(F.col("digest").isNotNull())
        class_ids = store(
            sets.groupBy("digest").agg(F.min("id").alias("class_id")), "set-classes"
        )
        classes = (
            look_up(
                sets.select("id", "size", "digest"),
                Lookup(class_ids, ["digest"], "inner"),
            )
            .select("id", "size", "class_id")
            .union(ranked.filter(F.col("digest").isNull()).select("id", "size", "id"))
            .toDF("doc_id", "n_shingles", "class_id")
        )
        representatives = class_ids.select(F.col("class_id").alias("id"))
        prefixes = join_document_results(
            sets.select("id", "size", "prefix"), representatives, ["id"], "left_semi"
        )
        members = cells.build_cell_members(self._postings(store(prefixes, "prefixes")))
        return store(classes, "document-classes"), sets.drop("digest"), members

    def _postings(self, prefixes: DataFrame) -> DataFrame:
        size = F.col("size")
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        unshared_count = (
            size
            - _integer_divide(size * numerator + denominator - 1, denominator)
            + 1
            - F.size("prefix")
        )
        postings = prefixes.select(
            "id", size, unshared_count.alias("unshared"), "prefix"
        )
        postings = postings.select(
            "id", size, "unshared", F.posexplode("prefix").alias("place", "key")
        )
        slot = (F.col("unshared") + F.col("place")).cast("int")
        # Apply the positional filter before the join: the remaining n-grams can only match sets up to this size.
        max_partner_size = (
            _integer_divide((size - slot) * (numerator + denominator), numerator) - size
        )
        load = F.least(
            F.greatest(size / TYPICAL_SET_SIZE, F.lit(1)) / self.chunk_items,
            F.lit(MAX_SET_LOAD),
        )
        return postings.select(
            "key",
            "id",
            slot.alias("slot"),
            size,
            max_partner_size.alias("reach"),
            load.alias("load"),
        )

    def _links(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        compare = partial(_find_tile_links, ratio=self._ratio, spanning=spanning)
        return store(
            cells.compare_in_tiles(tiles, sets, compare, LINK_SCHEMA), "set-links"
        )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _as_singleton_groups(members: DataFrame) -> DataFrame:
    """Put each member in its own group, marked as not yet compared with any other."""
    return members.withColumns({"group": F.col("id"), "met": F.col("id")})


def _find_component_roots(links: DataFrame) -> DataFrame:
    with freeing_shuffles(links.sparkSession):
        return connected_components(links.select("left_id", "right_id")).toDF(
            "id", "root"
        )


def shingle_sets(
    block: pa.Table, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct ids, a flat array of each document's distinct shingle hashes, and offsets into it."""
    block = block.sort_by("doc_id")
    tokens, word_counts = split_words(pc.ascii_lower(block["text"]))
    vocabulary = tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad short texts so they produce one shingle.
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, words))
    sequence = np.zeros(padded_offsets[-1], np.uint64)
    sequence[ranges(padded_offsets[:-1], word_counts)] = word_hashes[
        tokens.indices.to_numpy()
    ]
    hashes = np.zeros(len(sequence) - words + 1, np.uint64)
    for i in range(words):
        hashes = mix64(hashes + sequence[i : i + len(hashes)])
    shingle_counts = np.where(word_counts > 0, np.diff(padded_offsets) - words + 1, 0)
    hashes = hashes[ranges(padded_offsets[:-1], shingle_counts)]

    ids = block["doc_id"].to_numpy()
    is_document_start = is_run_start(ids)
    offsets = lengths_to_offsets(shingle_counts)[np.append(is_document_start, True)]
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_distinct = np.append(is_run_start(hashes), True)
    is_distinct[offsets] = True
    return (
        ids[is_document_start],
        hashes[is_distinct[:-1]],
        lengths_to_offsets(is_distinct[:-1])[offsets],
    )


def _rank_block_ngrams(
    block: pa.Table, levels_of: FrequencyLevelLookup, words: int, ratio: Fraction
) -> pa.Table:
    """Return each document's set size and, if it can have a link, its set digest and shared n-grams, rarest first.

    Each n-gram is encoded with its frequency level in the high bits, so numeric order matches the global ordering
    used by the join.
    """
    ids, hashes, offsets = shingle_sets(block, words)
    ngrams = levels_of(hashes).astype(np.int64) << _HASH_BITS | (
        hashes >> (64 - _HASH_BITS)
    ).astype(np.int64)
    shared_counts = np.diff(lengths_to_offsets(ngrams >> _HASH_BITS > 0)[offsets])
    digests, prefixes, suffixes = ([None] * len(ids) for _ in range(3))
    for i in np.flatnonzero(
        shared_counts * ratio.denominator
        >= np.maximum(np.diff(offsets), 1) * ratio.numerator
    ):
        sorted_ngrams = np.sort(ngrams[offsets[i] : offsets[i + 1]])
        prefix_length = len(sorted_ngrams) - math.ceil(ratio * len(sorted_ngrams)) + 1
        digests[i] = xxhash.xxh3_128_digest(sorted_ngrams)
        prefixes[i] = sorted_ngrams[
            len(sorted_ngrams) - shared_counts[i] : prefix_length
        ]
        suffixes[i] = sorted_ngrams[prefix_length:].tobytes()
    return pa.table(
        {
            "id": ids,
            "size": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "suffix": pa.array(suffixes, pa.binary()),
        }
    )


class _TileMember:
    """A shingle set in a tile. `places` maps each prefix n-gram to its index in `grams`, the set's shared n-grams."""

    def __init__(self, row: dict, prefix: np.ndarray, slots: np.ndarray):
        self.id = row["id"]
        self.size = row["size"]
        self.group = row["group"]
        self.grams = np.concatenate([prefix, np.frombuffer(row["suffix"], np.int64)])
        self.places = dict(zip(prefix.tolist(), range(len(prefix)), strict=True))
        self.unshared = self.size - len(self.grams)
        self.keys = set(prefix[slots - self.unshared].tolist())
        # Exclusion keys: two members that share one are compared in another tile.
        self.circles = [
            ("met", row["met"]),
            *([("chunk", row["chunk"])] if row["left"] != row["right"] else []),
        ]


def part_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Partition sorted sets at common pivots and count each set's values per partition.

    This is the suffix filter with pivots chosen once for many pairs: within each partition, the overlap of two sets
    is at most the smaller of their counts.
    """
    sample = np.sort(
        np.concatenate([values[:: len(values) // SUFFIX_PARTS + 1] for values in sets])
    )
    pivots = sample[:: len(sample) // SUFFIX_PARTS + 1]
    split_indices = np.array([values.searchsorted(pivots) for values in sets])
    return np.diff(
        split_indices, prepend=0, append=[[len(values)] for values in sets]
    ).astype(np.int32)


def _filter_candidates(
    sizes: np.ndarray,
    partition_sizes: np.ndarray,
    member_index: int,
    numerator: int,
    denominator: int,
) -> int:
    """Return a bitset of the members before `member_index` that pass the length and suffix filters against it."""
    size = sizes[member_index]
    other_sizes = sizes[:member_index]
    is_candidate = (
        np.minimum(size, other_sizes) * denominator
        >= np.maximum(size, other_sizes) * numerator
    )
    is_candidate &= (
        np.minimum(partition_sizes[member_index], partition_sizes[:member_index]).sum(
            axis=1
        )
        * (numerator + denominator)
        >= (size + other_sizes) * numerator
    )
    return int.from_bytes(
        np.packbits(is_candidate, bitorder="little").tobytes(), "little"
    )


def _similarity(
    member: _TileMember,
    other: _TileMember,
    first_common: int,
    numerator: int,
    denominator: int,
) -> float | None:
    """Return the Jaccard similarity of two sets, or None if it is below `numerator / denominator`.

    The positional filter is applied before verification.
    """
    min_overlap = -(
        -(member.size + other.size) * numerator // (numerator + denominator)
    )
    left = member.grams[member.places[first_common] :]
    right = other.grams[other.places[first_common] :]
    if min(len(left), len(right)) < min_overlap:
        return None
    overlap = int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
    return (
        overlap / (member.size + other.size - overlap)
        if overlap >= min_overlap
        else None
    )


def _find_tile_links(
    tile: pa.RecordBatch, ratio: Fraction, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield links whose first common n-gram belongs to the tile's cell; if `spanning`, only those that merge groups.

    Each member probes an inverted index of the preceding members, with posting lists stored as bitsets. Members with
    the smallest fraction of unshared n-grams come first because they are the most likely to match.
    """
    rows = tile.drop_columns(["prefix", "slots"]).to_pylist()
    prefixes, slots = (
        (values.values.to_numpy() for values in tile[name])
        for name in ("prefix", "slots")
    )
    members = sorted(
        map(_TileMember, rows, prefixes, slots),
        key=lambda member: member.unshared / member.size,
    )
    numerator = ratio.numerator
    denominator = ratio.denominator
    sizes = np.array([member.size for member in members])
    partition_sizes = part_sizes([member.grams for member in members])
    inverted_index = defaultdict(int)
    exclusion_masks = defaultdict(int)
    group_masks = defaultdict(int)
    for i, member in enumerate(members):
        group_masks[member.group] |= 1 << i
    component_masks = [group_masks[member.group] for member in members]

    for i, member in enumerate(members):
        eligible_mask = _filter_candidates(
            sizes, partition_sizes, i, numerator, denominator
        )
        member_bit = 1 << i
        for exclusion_key in member.circles:
            eligible_mask &= ~exclusion_masks[exclusion_key]
            exclusion_masks[exclusion_key] |= member_bit
        for ngram in member.places:
            candidates = inverted_index[ngram] & eligible_mask
            inverted_index[ngram] |= member_bit
            eligible_mask ^= candidates
            while (
                candidates
                and ngram in member.keys
                and (candidates := candidates & ~component_masks[i])
            ):
                j = (candidates & -candidates).bit_length() - 1
                candidates &= candidates - 1
                if similarity := _similarity(
                    member, members[j], ngram, numerator, denominator
                ):
                    yield *sorted((member.id, members[j].id)), similarity
                    if spanning:
                        merged = component_masks[i] | component_masks[j]
                        component_masks = [
                            merged if mask & merged else mask
                            for mask in component_masks
                        ]
