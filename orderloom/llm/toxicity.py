"""Score toxicity using the per-word log-likelihood ratio between a toxic and an ordinary (non-toxic) language model."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import ranges, split_words, iter_text_slices
from orderloom.llm.kneser_ney import (
    CLASSES,
    START_TOKEN,
    STEM_LENGTHS,
    SYMBOL_BITS,
    ClassModels,
    Vocabulary,
)
from orderloom.llm.runtime import ship_library, store, materialize_with_metrics

# Words are lowercased runs of letters, marks and digits.
WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN\s]+"
# An expression indicates toxicity only if its rate in toxic texts is at least this many times its ordinary rate.
MIN_LIFT = 4.0
# Prefer a shorter stem, which also covers unseen forms, if its toxic share is at least this fraction of the longer's.
STEM_TOLERANCE = 0.95

CountsWithTotals = tuple[DataFrame, dict]

_TRIGRAM_COLUMNS = ["first", "second", "word"]


def _tokenize_trigrams(
    texts: pa.Array,
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the distinct words plus `START_TOKEN`, each trigram's three word indices, and trigram counts per text."""
    words, counts = split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, WORD_SEPARATOR_PATTERN, " "))
    )
    indices = words.indices.to_numpy()
    positions = ranges(np.zeros_like(counts), counts)
    trigram_indices = [
        np.where(positions >= lag, np.roll(indices, lag), len(words.dictionary))
        for lag in (2, 1, 0)
    ]
    return (
        pa.concat_arrays(
            [words.dictionary, pa.array([START_TOKEN], words.dictionary.type)]
        ),
        trigram_indices,
        counts,
    )


def _encode_ngrams(symbols: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(lambda acc, symbol: acc << SYMBOL_BITS | symbol, symbols)


def log_likelihood_ratios(models: ClassModels, texts: pa.Array) -> pa.Array:
    """Return each text's toxic minus ordinary log-likelihood divided by its word count, or null if it has no words."""
    sums = np.zeros(len(texts))
    lengths = np.zeros(len(texts))
    for chunk in iter_text_slices(texts):
        words, trigram_indices, counts = _tokenize_trigrams(texts[chunk])
        symbols = models.vocabulary.symbols(words)
        ngrams = pa.array(
            _encode_ngrams([symbols[indices] for indices in trigram_indices])
        ).dictionary_encode()
        log_ratios = np.log(
            np.divide(*models.probabilities(ngrams.dictionary.to_numpy()))
        )[ngrams.indices.to_numpy()]
        sums[chunk] = np.bincount(
            np.repeat(np.arange(len(counts)), counts), log_ratios, len(counts)
        )
        lengths[chunk] = counts
    return pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)


def _ratio(spark: SparkSession, models: ClassModels, text: Column) -> Column:
    ship_library(spark)
    broadcast_models = spark.sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def likelihood_ratio_udf(texts: pa.Array) -> pa.Array:
        return log_likelihood_ratios(broadcast_models.value, texts)

    return likelihood_ratio_udf(F.make_valid_utf8(text))


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that maps their log-likelihood ratio to a probability.

    Ratios far larger than `typical`, as seen in very short texts, are first compressed with an asinh transform.
    """

    models: ClassModels
    typical: float
    slope: float
    intercept: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return a toxicity score from 0 to 1 based only on the full text. Null texts and texts without words get 0."""
        logit = (
            self.slope * F.asinh(_ratio(spark, self.models, text) / self.typical)
            + self.intercept
        )
        return F.zeroifnull(1 / (1 + F.exp(-logit)))

    def keep_clean(
        self, documents: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return rows scoring below `threshold`, with all columns. Rows are scored independently, without a shuffle."""
        return documents.filter(
            self.score(documents.sparkSession, F.col(text_column)) < threshold
        )


def _iter_trigram_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            words, trigram_indices, counts = _tokenize_trigrams(batch["text"][chunk])
            is_toxic = np.repeat(
                batch["toxic"][chunk].to_numpy(zero_copy_only=False), counts
            )
            yield pa.record_batch(
                [is_toxic, *map(words.take, trigram_indices)],
                ["toxic", *_TRIGRAM_COLUMNS],
            )


def _count_continuations(ngrams: DataFrame, words: list[str]) -> CountsWithTotals:
    """Return per-class continuation counts (distinct preceding words) for each lower-order n-gram, and their totals."""
    counts = ngrams.groupBy(*words).agg(
        *(F.count_if(F.col(label) > 0).alias(label) for label in CLASSES)
    )
    totals = {label: F.zeroifnull(F.sum(label)) for label in CLASSES}
    return materialize_with_metrics(
        counts, "continuations", kinds=F.count("*"), **totals
    )


def _select_toxic_expressions(
    expressions: DataFrame, totals: dict, toxic_texts: float, size: int
) -> dict[tuple, float]:
    """Return up to `size` expressions significantly associated with toxic texts, mapped to their toxic share of uses.

    The G-test uses continuation counts, so many copies of one toxic text do not make all of its words look toxic. An
    expression must exceed both the toxic share of all continuation counts and the share of texts that are toxic
    (`toxic_texts`), so a single very large ordinary text cannot have that effect either.
    """
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    words = expressions.drop(*CLASSES).columns
    prior = max(
        (totals["toxic"] + 1) / (totals["toxic"] + totals["ordinary"] + 2), toxic_texts
    )
    terms = (
        count * F.log(count / (toxic + ordinary) / rate)
        for count, rate in ((toxic, prior), (ordinary, 1 - prior))
    )
    g_score = 2 * sum(map(F.zeroifnull, terms))
    meets_lift = toxic * (1 - prior) >= MIN_LIFT * ordinary * prior
    ranked = expressions.filter(
        meets_lift & (g_score >= 2 * math.log(totals["kinds"] + 1))
    ).orderBy(-g_score, *words)
    return {
        row[:-1]: row[-1]
        for row in ranked.limit(size)
        .select(*words, toxic / (toxic + ordinary))
        .collect()
    }


def _vocabulary(
    unigrams: CountsWithTotals, bigrams: CountsWithTotals, toxic_texts: float, size: int
) -> Vocabulary:
    """Select the most predictive words and stems, plus the words of toxic bigrams where neither is toxic on its own."""
    counts, totals = unigrams
    prefixes = (
        F.when(F.length("word") >= length, F.substring("word", 1, length))
        for length in STEM_LENGTHS
    )
    by_stem = counts.withColumn(
        "stem", F.explode(F.array_compact(F.array(*prefixes)))
    ).groupBy("stem")
    shares = _select_toxic_expressions(
        by_stem.agg(*(F.sum(label).alias(label) for label in CLASSES)),
        totals,
        toxic_texts,
        size,
    )
    stems = [
        stem
        for (stem,), share in sorted(shares.items())
        if all(
            shares.get((stem[:length],), 0) < share * STEM_TOLERANCE
            for length in range(len(stem))
        )
    ]
    stems = pa.array(stems, pa.string())
    words = {
        word for (word,) in _select_toxic_expressions(*unigrams, toxic_texts, size)
    }
    pairs = np.array(
        list(_select_toxic_expressions(*bigrams, toxic_texts, size)), object
    ).reshape(-1, 2)
    pair_symbols = Vocabulary(pa.array(words, pa.string()), stems).symbols(
        pa.array(pairs.ravel(), pa.string())
    )
    words.update(pairs[~pair_symbols.reshape(-1, 2).any(axis=1)].ravel())
    return Vocabulary(pa.array(sorted({START_TOKEN, *words}), pa.string()), stems)


def _aggregate_by_symbol(
    ngram_counts: DataFrame, vocabulary: Vocabulary, max_ngrams: int
) -> pa.Table:
    """Map each n-gram's words to vocabulary symbols and sum the per-class counts by encoded n-gram."""

    @F.arrow_udf("long")
    def encode_ngram_udf(*words: pa.Array) -> pa.Array:
        encoded = [column.dictionary_encode() for column in words]
        return pa.array(
            _encode_ngrams(
                [
                    vocabulary.symbols(part.dictionary)[part.indices.to_numpy()]
                    for part in encoded
                ]
            )
        )

    ngrams = ngram_counts.select(
        encode_ngram_udf(*ngram_counts.drop(*CLASSES).columns).alias("gram"), *CLASSES
    )
    totals = ngrams.groupBy("gram").agg(
        *(F.sum(label).alias(label) for label in CLASSES),
        *(F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in CLASSES),
    )
    return (
        totals.orderBy(F.desc(F.col("toxic") + F.col("ordinary")), "gram")
        .limit(max_ngrams)
        .toArrow()
    )


def _calibrate(ratios: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float, float]:
    """Fit Platt scaling and return the ratio scale, slope and intercept. Soft targets keep the weights finite."""
    positives = int(is_toxic.sum())
    negatives = int((~is_toxic).sum())
    prior = math.log((positives + 1) / (negatives + 2))
    if (
        not positives
        or not negatives
        or ratios[is_toxic].mean() <= ratios[~is_toxic].mean()
    ):
        return 1.0, 0.0, prior
    targets = np.where(is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    scale = float(np.median(np.abs(ratios[ratios != 0])))
    features = np.column_stack([np.arcsinh(ratios / scale), np.ones(len(ratios))])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        ).sum()

    weights = np.array([0.0, prior])
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        weights = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
    return scale, *weights.tolist()


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_expressions: int = 20_000,
    max_ngrams: int = 200_000,
    discount: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the full texts of at most `max_examples` labelled ids, sampled by id hash.

    N-grams are counted in Spark. Model size is bounded: the vocabulary takes at most `max_expressions` each of words,
    stems and bigrams, and each n-gram order keeps its `max_ngrams` most frequent entries.

    Any nonzero label means toxic. Rows with a null id, label or text contribute nothing, and examples are deduplicated
    by text and label. If a class has no examples or no expression is predictive, all texts with words get the same
    score, which is below 0.5 unless most examples are toxic. Other columns of either DataFrame are ignored.
    """
    spark = documents.sparkSession
    ship_library(spark)
    valid_labels = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("int") != 0).alias("toxic"),
    ).dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "toxic").limit(max_examples)
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").select(
        "toxic", F.make_valid_utf8("text").alias("text")
    )
    toxic_texts = (F.count_if("toxic") + 1) / (F.count("*") + 2)
    examples, metrics = materialize_with_metrics(
        examples.distinct(), "toxicity-examples", toxic_texts=toxic_texts
    )

    occurrences = examples.mapInArrow(
        _iter_trigram_batches, "toxic boolean, first string, second string, word string"
    )
    class_counts = F.count_if("toxic").alias("toxic"), F.count_if(
        ~F.col("toxic")
    ).alias("ordinary")
    trigrams = store(
        occurrences.groupBy(*_TRIGRAM_COLUMNS).agg(*class_counts), "trigrams"
    )
    bigrams = _count_continuations(trigrams, _TRIGRAM_COLUMNS[1:])
    unigrams = _count_continuations(bigrams[0], _TRIGRAM_COLUMNS[2:])
    vocabulary = _vocabulary(unigrams, bigrams, metrics["toxic_texts"], max_expressions)
    counts = [
        _aggregate_by_symbol(ngrams, vocabulary, max_ngrams)
        for ngrams in (unigrams[0], bigrams[0], trigrams)
    ]
    models = ClassModels.estimate(vocabulary, counts, discount)

    scored = (
        examples.select(_ratio(spark, models, F.col("text")).alias("ratio"), "toxic")
        .toArrow()
        .drop_null()
    )
    scored = scored.sort_by([("ratio", "ascending"), ("toxic", "ascending")])
    has_features = len(vocabulary) > 2
    return ToxicityModel(
        models,
        *_calibrate(
            scored["ratio"].to_numpy() * has_features, scored["toxic"].to_numpy()
        ),
    )
