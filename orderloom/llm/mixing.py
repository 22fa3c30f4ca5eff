"""Mix sources to target weights using Pareto order sampling. Uses only built-in DataFrame functions.

If a source's target is 1.3 times its size, every document is included once and the remaining 0.3 is sampled. Each
document has an inclusion probability p and a deterministic uniform random value u, and is ranked by the odds ratio
of u to p; a sample of fixed size n consists of the n smallest ranks (Rosén, "On sampling with probability
proportional to size"). Sampling is stratified by document length, so that a fixed document count also yields a
nearly fixed word count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.runtime import store, materialize_with_metrics
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.ordering import number_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
STRATA_PER_DOUBLING = 2

_STRATUM_KEYS = ["source", "stratum"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix, with sizes measured in words.

    `weights` maps each source, including None, to its weight; unlisted sources are excluded. A sequence is instead
    assigned round-robin to the sources sorted by name, nulls last. The total word budget is `budget` times the corpus
    size. Each source is capped at `max_repeats` times its own size, and any excess is redistributed to the other
    sources by weight. Inclusion probabilities are proportional to document size raised to the power `length_bias`:
    0 preserves the length distribution, and 1 samples in proportion to size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    length_bias: float = 0.5
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return columns for the source (wrapped in a struct for null-safe joins), word count and uniform random value."""
    hash_key = F.coalesce(F.col(config.id_column).cast("string"), config.text_column)
    return [
        F.struct(F.col(config.source_column).cast("string").alias("name")).alias(
            "source"
        ),
        F.zeroifnull(F.regexp_count(config.text_column, F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
        (
            (F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), hash_key), 12) + 0.5)
            / 2**52
        ).alias("uniform"),
    ]


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source_name = F.col("source.name")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source_name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    numbered = number_rows(sources, "place", [source_name.asc_nulls_last()])
    return numbered.withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_index]
    ).drop("place")


def _with_targets(sources: DataFrame, words: float, max_repeats: int) -> DataFrame:
    """Add each source's `target` by weighted water-filling: split `words` by weight, subject to per-source caps."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _plan_source_sampling(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, number of full copies (`whole`) and inclusion probability `scale`."""
    lengths = sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    lengths, metrics = materialize_with_metrics(
        lengths, "mix-lengths", words=F.zeroifnull(F.sum("words"))
    )
    sources = _with_weights(
        lengths.groupBy("source").agg(F.sum("words").alias("source_size")),
        config.weights,
    )
    sources = _with_targets(
        sources, config.budget * metrics["words"], config.max_repeats
    )
    sources = sources.withColumn(
        "whole", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )

    # Probabilities are capped at 1. For each length, compute the scale that would meet the target if all longer
    # documents had probability 1; the true scale is the maximum. The windows process one row per distinct length.
    longest_first = (
        Window.partitionBy("source")
        .orderBy(F.desc("size"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shortest_first = (
        Window.partitionBy("source")
        .orderBy("size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    guaranteed_words = F.col("whole") * F.col("source_size") + F.zeroifnull(
        F.sum("words").over(longest_first)
    )
    weighted_words = F.sum(F.col("words") * F.pow("size", config.length_bias)).over(
        shortest_first
    )
    scales = look_up(lengths, Lookup(sources, ["source"], "inner")).withColumn(
        "scale", F.try_divide(F.col("target") - guaranteed_words, weighted_words)
    )
    plans = scales.groupBy("source", "source_size", "target", "whole").agg(
        F.zeroifnull(F.max("scale")).alias("scale")
    )
    return store(plans, "mix-sources")


def _with_stratum(sizes: DataFrame) -> DataFrame:
    return sizes.withColumn(
        "stratum", F.floor(F.log2(F.col("size") + 1) * STRATA_PER_DOUBLING)
    )


def _ranked(df: DataFrame, config: MixConfig) -> DataFrame:
    """Add the inclusion probability `chance`, the Pareto `rank` mapped from [0, infinity] to [0, 1], and its `bin`.

    The number of bins is the square root of the stratum's maximum possible document count.
    """
    p, u = F.col("chance"), F.col("uniform")
    odds_numerator = u * (1 - p)
    odds_denominator = (1 - u) * p
    probability = F.least(
        F.lit(1.0), F.col("scale") * F.pow("size", config.length_bias)
    )
    num_bins = F.sqrt(
        F.col("source_size") / F.pow(F.lit(2), F.col("stratum") / STRATA_PER_DOUBLING)
    )
    ranked = df.withColumn("chance", probability).withColumn(
        "rank", odds_numerator / (odds_numerator + odds_denominator)
    )
    return ranked.withColumn("bin", F.floor(F.col("rank") * num_bins))


def _compute_sample_sizes(bins: DataFrame) -> DataFrame:
    """Convert each stratum's expected words to a document count, carrying rounding error to the next shorter stratum."""
    strata = bins.groupBy(*_STRATUM_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("documents", "draws", "words"))
    )

    def allocate_quota(acc: Column, stratum: Column) -> Column:
        expected_words = stratum["words"].cast("double")
        target_words = acc["owed"] + expected_words
        mean_length = expected_words / stratum["draws"]
        sample_size = F.greatest(
            F.lit(0),
            F.least(
                stratum["documents"], F.round(target_words / mean_length).cast("long")
            ),
        )
        quota = F.struct(
            stratum["stratum"].alias("stratum"), sample_size.alias("wanted")
        )
        updated_quotas = F.array_append(acc["settled"], quota)
        return F.struct(
            (target_words - sample_size * mean_length).alias("owed"),
            updated_quotas.alias("settled"),
        )

    empty_quotas = F.array().cast("array<struct<stratum: bigint, wanted: bigint>>")
    initial_state = F.struct(F.lit(0.0).alias("owed"), empty_quotas.alias("settled"))
    longest_first = F.sort_array(
        F.collect_list(F.struct("stratum", "documents", "draws", "words")), asc=False
    )
    quotas = F.aggregate(longest_first, initial_state, allocate_quota)["settled"].alias(
        "quotas"
    )
    return (
        strata.filter(F.col("draws") > 0)
        .groupBy("source")
        .agg(quotas)
        .select("source", F.inline("quotas"))
    )


def _compute_rank_cutoffs(
    sizes: DataFrame, plans: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the largest rank included in each stratum's sample.

    To avoid sorting entire strata, ranks are counted per bin and only the bin containing the cutoff is sorted.
    """
    sizes_with_plans = look_up(
        _with_stratum(sizes.filter(F.col("size") > 0)),
        Lookup(plans, ["source"], "inner"),
    )
    ranked = _ranked(sizes_with_plans.filter(F.col("scale") > 0), config)
    # Sum the expected draws and words as decimals so that totals are order-independent and reruns are deterministic.
    bins = ranked.groupBy(*_STRATUM_KEYS, "bin").agg(
        F.count("*").alias("documents"),
        F.sum(F.col("chance").cast("decimal(28,12)")).alias("draws"),
        F.sum((F.col("chance") * F.col("size")).cast("decimal(28,12)")).alias("words"),
    )
    bins = store(bins, "mix-bins")

    preceding_bins = (
        Window.partitionBy(*_STRATUM_KEYS)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_quota = F.col("wanted") - F.zeroifnull(
        F.sum("documents").over(preceding_bins)
    )
    cutoff_bins = bins.join(_compute_sample_sizes(bins), _STRATUM_KEYS).withColumn(
        "missing", remaining_quota
    )
    cutoff_bins = cutoff_bins.filter(
        F.col("missing").between(1, F.col("documents"))
    ).select(*_STRATUM_KEYS, "bin", "missing")
    cutoff_plans = cutoff_bins.withColumnRenamed("bin", "last_bin").join(
        plans, "source"
    )

    candidates = _ranked(
        look_up(
            _with_stratum(sizes),
            Lookup(store(cutoff_plans, "mix-last-bins"), _STRATUM_KEYS, "inner"),
        ),
        config,
    )
    candidates = candidates.filter(F.col("bin") == F.col("last_bin"))
    row_number = F.row_number().over(Window.partitionBy(*_STRATUM_KEYS).orderBy("rank"))
    cutoff_rows = candidates.withColumn("place", row_number).filter(
        F.col("place") == F.col("missing")
    )
    return store(
        cutoff_rows.select(*_STRATUM_KEYS, F.col("rank").alias("cutoff")), "mix-cutoffs"
    )


def _with_copy_counts(df: DataFrame, sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Plan the mix from the materialized `sizes` and add each row's number of `copies` to `df`."""
    plans = _plan_source_sampling(sizes, config)
    cutoffs = _compute_rank_cutoffs(sizes, plans, config)
    ranked = _ranked(
        look_up(
            _with_stratum(df), Lookup(plans, ["source"]), Lookup(cutoffs, _STRATUM_KEYS)
        ),
        config,
    )
    return ranked.withColumn(
        "copies",
        F.col("whole") + F.when(F.col("rank") <= F.col("cutoff"), 1).otherwise(0),
    )


def allocate_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's copy count, returning `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    Documents are never truncated. The result depends on the rows and the seed, not on row order or partitioning. A
    null source is treated as a separate source. A null or empty text has size 0 and gets only its source's full
    copies. A row with a null id derives its random value from its text. Duplicate rows each count towards the sizes
    and tie in rank, so either all or none are sampled. Other columns are ignored; empty input produces empty output.
    """
    sizes = store(
        documents.select(
            F.col(config.id_column).alias("doc_id"), *_sampling_columns(config)
        ),
        "mix-sizes",
    )
    allocations = _with_copy_counts(sizes, sizes, config)
    return allocations.select(
        "doc_id",
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset: each row repeated by its `allocate_copies` count, with all columns unchanged.

    Rows are compared with their stratum's cutoff in their existing partitions, so text is shuffled only if there are
    too many sources to broadcast.
    """
    sizes = store(documents.select(*_sampling_columns(config)), "mix-sizes")
    allocations = _with_copy_counts(
        documents.select(*_sampling_columns(config), F.struct("*").alias("row")),
        sizes,
        config,
    )
    return allocations.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
