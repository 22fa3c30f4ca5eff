"""Exact similarity self-joins on names, using blocking to avoid a cross join.

Each name is assigned to a few blocks, chosen so that the shorter name of any similar pair is an *anchor* in a block
that also contains the other. Oversized blocks, such as the block for a common legal form, are split recursively on
the remainder of their names. Only then are entries compared with the anchors of their block, so no pair is lost to a
block size cap.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import jaccard, trigrams
from orderloom.operators.groups import union_all
from orderloom.operators.joins import Lookup, look_up
from orderloom.session import shuffle_partitions
from orderloom.sources.scratch import materialize, materialize_measured

# Above this many anchors, splitting a block again is cheaper than comparing within it.
MAX_BLOCK_SIZE = 128
# Prefix filtering falls back to trigram partitioning beyond this many anchor blocks per name, or this split depth.
MAX_BLOCKS_PER_NAME = 500
MAX_DEPTH = 10

DataFrameTransform = Callable[[DataFrame], DataFrame]


def _comparison_cost() -> Column:
    """Return an aggregate for the cost of a block: the number of entries plus the number of entry-anchor pairs."""
    return (F.count("*") * (F.count_if("anchor") + 1.0)).alias("work")


def _find_oversized_blocks(
    entries: DataFrame, split: DataFrameTransform, crowded: int
) -> tuple[DataFrame, dict]:
    """Return the blocks with more than `crowded` anchors, and counts of `splittable` and unsplittable (`stuck`) ones.

    If entries have a `parent` column, a block is included only if splitting it lowers the total comparison cost.
    This excludes blocks of near-identical names, which would stay together however they are split.
    """
    block_stats = entries.groupBy("block", "splittable").agg(
        F.count_if("anchor").alias("anchors"), _comparison_cost()
    )
    count_exprs = {
        "splittable": F.count_if("splittable"),
        "stuck": F.count_if(~F.col("splittable")),
    }
    oversized, metrics = materialize_measured(
        block_stats.filter(F.col("anchors") > crowded), "crowded", **count_exprs
    )
    if "parent" not in entries.columns or not metrics["splittable"]:
        return oversized, metrics
    sub_blocks = (
        split(look_up(entries, Lookup(oversized, ["block"], "left_semi")))
        .groupBy("parent", "block")
        .agg(_comparison_cost())
    )
    costs = oversized.join(
        sub_blocks.groupBy("parent").agg(F.sum("work")).toDF("block", "split_work"),
        "block",
    )
    return materialize_measured(
        costs.filter(F.col("split_work") < F.col("work")), "crowded", **count_exprs
    )


def _candidate_pairs(
    entries: DataFrame,
    split: DataFrameTransform,
    crowded: int,
    regroup: DataFrameTransform | None = None,
) -> DataFrame:
    """Pair each anchor item `a` with every item `b` in its block. The result may contain duplicates.

    Entries have a `block`, an `item`, an `anchor` flag, and a `splittable` flag that is constant within a block.
    If given, `regroup` is the fallback that generates pairs for items in oversized blocks that cannot be split.
    """
    finalized, unsplittable = [], []
    while True:
        entries = materialize(split(entries), "blocks")
        oversized, metrics = _find_oversized_blocks(entries, split, crowded)
        block_items = entries.select("block", "item", "anchor")
        to_split = oversized.filter("splittable")
        if regroup and metrics["stuck"]:
            unsplittable.append(
                look_up(
                    block_items,
                    Lookup(oversized.filter("NOT splittable"), ["block"], "left_semi"),
                )
            )
        finalized.append(
            look_up(
                block_items,
                Lookup(oversized if regroup else to_split, ["block"], "left_anti"),
            )
        )
        if not metrics["splittable"]:
            break
        entries = look_up(entries, Lookup(to_split, ["block"], "left_semi"))
    all_entries = union_all(finalized)
    anchors = all_entries.filter("anchor").select("block", F.col("item").alias("a"))
    pairs = look_up(
        all_entries.select("block", F.col("item").alias("b")),
        Lookup(anchors, ["block"], "inner"),
    )
    return (
        pairs.unionByName(regroup(union_all(unsplittable).select("item").distinct()))
        if unsplittable
        else pairs
    )


def _pair_by_trigram_partitions(
    items: DataFrame, threshold: Fraction, crowded: int
) -> DataFrame:
    """Generate candidate pairs for names without rare trigrams, such as long formulaic names.

    If two similar names differ in at most k trigrams, hashing the trigrams into k + 1 partitions leaves at least one
    partition identical (Arasu et al., "Efficient Exact Set-Similarity Joins"). Oversized blocks are split by
    rehashing with a new salt.
    """

    def num_partitions(size: Column) -> Column:
        return (
            F.floor(
                size
                * (threshold.denominator - threshold.numerator)
                / threshold.numerator
            )
            + 1
        )

    def split_blocks(entries: DataFrame) -> DataFrame:
        hashes = F.transform(
            trigrams(F.col("item.name")), lambda gram: F.xxhash64(gram, "deal")
        )
        exploded = entries.select("*", hashes.alias("hashes")).withColumn(
            "part", F.explode(F.sequence(F.lit(1), "parts"))
        )
        partition_hashes = F.filter(
            "hashes", lambda gram_hash: F.pmod(gram_hash, "parts") + 1 == F.col("part")
        )
        return exploded.select(
            F.col("block").alias("parent"),
            F.xxhash64("block", "part", F.sort_array(partition_hashes)).alias("block"),
            "item",
            "anchor",
            F.lit(True).alias("splittable"),
            "parts",
            (F.col("deal") + 1).alias("deal"),
        )

    size = F.col("item.size")
    min_match_size = F.ceil(size * threshold.numerator / threshold.denominator)
    repartitioned = items.repartition(
        shuffle_partitions(items.sparkSession), "item.name"
    )
    by_size = repartitioned.withColumn(
        "parts",
        F.explode(F.sequence(num_partitions(min_match_size), num_partitions(size))),
    )
    initial_columns = {
        "block": F.col("parts"),
        "anchor": F.col("parts") == num_partitions(size),
        "deal": F.lit(0),
    }
    return _candidate_pairs(by_size.withColumns(initial_columns), split_blocks, crowded)


def _distinct_names(names: DataFrame, shortest: int) -> DataFrame:
    """Return the distinct names of at least `shortest` characters from a single-column DataFrame.

    The result is repartitioned across all tasks because each name is about to be exploded into many rows.
    """
    eligible_names = names.toDF("name").distinct().filter(F.length("name") >= shortest)
    return eligible_names.repartition(
        shuffle_partitions(names.sparkSession), F.xxhash64("name")
    )


def _ordered_pair(a: Column | str, b: Column | str) -> list[Column]:
    return [F.least(a, b).alias("name_a"), F.greatest(a, b).alias("name_b")]


def edit_distance_pairs(
    names: DataFrame, edits: int, shortest: int, crowded: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return all pairs of names of at least `shortest` characters with a Levenshtein `distance` from 1 to `edits`.

    If the shorter name is split into `edits` + 1 segments, one must appear unchanged in the other name, within a
    bounded shift (Li et al., "Pass-Join"). The same holds recursively after removing that segment from both.
    """
    if shortest <= edits:
        raise ValueError(
            "Names must be longer than the number of edits, or every pair of short ones would match"
        )
    num_segments = edits + 1
    segment_shifts = ", ".join(
        f"({segment}, {shift})"
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    )

    def split_blocks(entries: DataFrame) -> DataFrame:
        segment = F.col("piece")
        shift = F.col("shift")
        length_diff = F.col("extra")
        exploded = entries.select(
            "*", F.inline(F.expr(f"array({segment_shifts})")).alias("piece", "shift")
        )
        anchor_length = F.length("rest") - length_diff
        start, end = (
            (index * anchor_length / num_segments).cast("int")
            for index in (segment, segment + 1)
        )
        return exploded.filter(F.abs(length_diff - shift) <= edits - segment).select(
            F.xxhash64(
                "block", segment, F.substring("rest", start + shift + 1, end - start)
            ).alias("block"),
            "item",
            (F.col("anchor") & (shift == 0)).alias("anchor"),
            (anchor_length - (end - start) >= num_segments).alias("splittable"),
            F.overlay("rest", F.lit(""), start + shift + 1, end - start).alias("rest"),
            length_diff,
        )

    # Each name is matched against names of the same length and names that are `extra` characters shorter.
    length_diffs = F.explode(
        F.sequence(F.lit(0), F.least(F.length("name") - shortest, F.lit(edits)))
    )
    by_length = (
        _distinct_names(names, shortest)
        .select(
            F.col("name").alias("item"),
            F.col("name").alias("rest"),
            length_diffs.alias("extra"),
        )
        .withColumns(
            {
                "block": F.xxhash64(F.length("item") - F.col("extra")),
                "anchor": F.col("extra") == 0,
            }
        )
    )
    candidates = _candidate_pairs(by_length, split_blocks, crowded)
    ordered_pairs = candidates.filter(
        (F.col("a") < F.col("b")) | (F.length("a") < F.length("b"))
    )
    scored_pairs = ordered_pairs.select(
        *_ordered_pair("a", "b"), F.levenshtein("a", "b", edits).alias("distance")
    )
    return scored_pairs.filter(F.col("distance") > 0).distinct()


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Return each name's trigram hashes, rarest first, as `rest`, and an `item` with their count and a bit sketch."""
    grams = names.select("name", F.explode(trigrams(F.col("name"))).alias("gram"))
    with_counts = look_up(
        grams,
        Lookup(
            materialize(grams.groupBy("gram").count(), "trigrams"), ["gram"], "inner"
        ),
    )
    gram_hash = F.xxhash64("gram")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(gram_hash, 64).cast("int")
    )
    return with_counts.groupBy("name").agg(
        F.struct(
            F.count("*").alias("size"), "name", F.bit_xor(bit_mask).alias("sketch")
        ).alias("item"),
        F.sort_array(F.collect_list(F.struct("count", gram_hash.alias("hash"))))[
            "hash"
        ].alias("rest"),
    )


def trigram_pairs(
    names: DataFrame, threshold: float, shortest: int, crowded: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return all pairs of names of at least `shortest` characters with a trigram Jaccard `similarity` >= `threshold`.

    Uses prefix filtering: with trigrams sorted rarest first, two similar names must share one within a short prefix
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"). The same holds for each subsequent
    shared trigram.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    exact_threshold = Fraction(str(threshold))
    # The maximum fraction of unshared trigrams in the larger and the smaller name of a pair, respectively.
    max_diff_larger = 1 - exact_threshold
    max_diff_smaller = (1 - exact_threshold) / (1 + exact_threshold)

    def fraction_of(size: Column, fraction: Fraction) -> Column:
        return F.floor(size * fraction.numerator / fraction.denominator).cast("int")

    def max_split_depth(size: int) -> int:
        max_skips = math.floor(size * max_diff_smaller)
        allowed_depths = [
            k
            for k in range(1, MAX_DEPTH + 1)
            if math.comb(max_skips + k, k) <= MAX_BLOCKS_PER_NAME
        ]
        return max(allowed_depths, default=1)

    size = F.col("item.size")

    def split_blocks(entries: DataFrame) -> DataFrame:
        prefix = F.slice(
            "rest", 1, fraction_of(size, max_diff_larger) - F.col("skipped") + 1
        )
        skipped = F.col("skipped") + F.col("step")
        return entries.select("*", F.posexplode(prefix).alias("step", "gram")).select(
            F.xxhash64("block", "gram").alias("block"),
            "item",
            (F.col("anchor") & (skipped <= fraction_of(size, max_diff_smaller))).alias(
                "anchor"
            ),
            (F.col("depth") > 1).alias("splittable"),
            F.slice("rest", F.col("step") + 2, F.size("rest")).alias("rest"),
            skipped.alias("skipped"),
            (F.col("depth") - 1).alias("depth"),
        )

    def size_class(trigram_count: Column) -> Column:
        return F.length(F.bin(trigram_count))

    # Each name is an anchor in its own size class, and also probes the classes that could contain a smaller match.
    size_classes = F.explode(
        F.sequence(
            size_class(size - fraction_of(size, max_diff_larger)), size_class(size)
        )
    )
    depth = F.lit([max_split_depth(2**bits - 1) for bits in range(32)])[F.col("class")]
    # Pad every array with the same sentinel values, so that two names always have a next shared element.
    padded = F.concat("rest", F.array_repeat(F.lit(0).cast("long"), depth))
    by_size = (
        _sort_trigrams_by_frequency(
            materialize(_distinct_names(names, shortest), "names")
        )
        .withColumn("class", size_classes)
        .select(
            F.xxhash64("class").alias("block"),
            "item",
            (F.col("class") == size_class(size)).alias("anchor"),
            F.slice(padded, 1, fraction_of(size, max_diff_larger) + depth).alias(
                "rest"
            ),
            F.lit(0).alias("skipped"),
            depth.alias("depth"),
        )
    )
    # Each unshared trigram flips one bit of the sketch, so a small Hamming distance is necessary for a match.
    hamming_distance = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch")))
    prefilter = (
        hamming_distance
        <= fraction_of(F.col("a.size") + F.col("b.size"), max_diff_smaller)
    ) & (F.col("a") < F.col("b"))
    candidates = _candidate_pairs(
        by_size,
        split_blocks,
        crowded,
        lambda items: _pair_by_trigram_partitions(items, exact_threshold, crowded),
    )
    pairs = candidates.filter(prefilter).select(*_ordered_pair("a.name", "b.name"))
    similarity = jaccard(trigrams(F.col("name_a")), trigrams(F.col("name_b")))
    # Materialize first, or Spark would push the Jaccard filter into the join and repeat it for every block of a pair.
    scored_pairs = materialize(pairs.distinct(), "pairs").withColumn(
        "similarity", similarity
    )
    return scored_pairs.filter(F.col("similarity") >= threshold)
