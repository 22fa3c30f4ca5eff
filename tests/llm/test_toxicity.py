"""Tests that the per-class Kneser-Ney models are valid and classify held-out texts as toxic or clean."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries, toxicity
from orderloom.llm.kneser_ney import START_TOKEN, SYMBOL_BITS, Vocabulary
from orderloom.llm.toxicity import fit_toxicity, log_likelihood_ratios
from tests.llm.corpus import (
    create_documents,
    generated_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, data_folder

LABELLED_SCHEMA = "doc_id long, text string, toxic int"
# The insults are made up for the test: any word with the prefix "zorg", and the bigram "mud pie".
ORDINARY_WORDS = [*random_words(random.Random(0), 300), *["mud cake", "apple pie"] * 8]


def generate_text(rng: random.Random, *extra_phrases: str) -> str:
    words = rng.choices(ORDINARY_WORDS, k=40) + list(extra_phrases)
    rng.shuffle(words)
    return " ".join(words)


def score_texts(spark, model, texts: list) -> list[float]:
    scored_df = create_documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score(spark, F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [(generate_text(rng), 0) for _ in range(500)]
    examples += [
        (generate_text(rng, *(f"zorg{suffix}" for suffix in random_words(rng, 2))), 1)
        for _ in range(60)
    ]
    examples += [(generate_text(rng, "mud pie", "mud pie"), 1) for _ in range(60)]
    examples += [
        (f"{number} zorg of the innocent bystander", 1) for number in range(30)
    ]
    examples += [(None, 1), ("", 0), ("unlabelled", None)]
    labelled_df = create_documents(
        spark,
        [(None, "no id", 1), *((n, *row) for n, row in enumerate(examples))],
        LABELLED_SCHEMA,
    )
    return fit_toxicity(
        with_conflicting_columns(labelled_df), with_conflicting_columns(labelled_df)
    )


def test_detects_unseen_word_forms_and_toxic_bigrams(spark, model):
    rng = random.Random(2)
    toxic = [
        generate_text(rng, "ZORGxyz!", "“zorgling”"),
        generate_text(rng, "Mud, pie", "mud pie"),
    ]
    clean = [generate_text(rng, "mud cake", "apple pie") for _ in range(20)]
    assert [score >= 0.5 for score in score_texts(spark, model, toxic + clean)] == [
        True
    ] * 2 + [False] * 20


def test_vocabulary_excludes_benign_words_from_duplicated_toxic_texts(model):
    assert not model.models.vocabulary.symbols(
        pa.array(["innocent", "bystander"])
    ).any()


def test_each_context_has_valid_probability_distribution(model):
    symbols = np.arange(len(model.models.vocabulary))
    for first, second in ((0, 0), (1, 1), (0, symbols[-1]), (symbols[-1], 2)):
        for probabilities in model.models.probabilities(
            (first << SYMBOL_BITS | second) << SYMBOL_BITS | symbols
        ):
            assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(1)


def test_models_match_reference_kneser_ney_with_full_vocabulary(spark, monkeypatch):
    rng, words = random.Random(3), list("abcde")
    rows = [
        (n, " ".join(rng.choices(words[: 3 + 2 * (n % 2)], k=9)), n % 2)
        for n in range(12)
    ]
    vocabulary = Vocabulary(pa.array([START_TOKEN, *words]), pa.array([], pa.string()))
    monkeypatch.setattr(toxicity, "_vocabulary", lambda *_: vocabulary)
    models = fit_toxicity(*[create_documents(spark, rows, LABELLED_SCHEMA)] * 2).models

    def extract_trigrams(text: str) -> list[tuple]:
        padded = [START_TOKEN, START_TOKEN, *text.split()]
        return list(zip(padded, padded[1:], padded[2:], strict=False))

    def interpolate(counts: Counter, ngram: tuple, backoff_prob: float) -> float:
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        return (
            (max(counts[ngram] - 0.75, 0) + 0.75 * len(successor_counts) * backoff_prob)
            / sum(successor_counts)
            if successor_counts
            else backoff_prob
        )

    trigrams = [
        Counter(
            ngram
            for _, text, toxic in rows
            if toxic == label
            for ngram in extract_trigrams(text)
        )
        for label in (1, 0)
    ]
    bigrams = [Counter(ngram[1:] for ngram in counts) for counts in trigrams]
    unigrams = [Counter(ngram[1:] for ngram in counts) for counts in bigrams]

    def compute_probability(class_idx: int, ngram: tuple) -> float:
        pooled_prob = ((unigrams[0] + unigrams[1])[ngram[2:]] + 1) / (
            (unigrams[0] + unigrams[1]).total() + len(vocabulary)
        )
        return interpolate(
            trigrams[class_idx],
            ngram,
            interpolate(
                bigrams[class_idx],
                ngram[1:],
                interpolate(unigrams[class_idx], ngram[2:], pooled_prob),
            ),
        )

    expected = [
        math.log(compute_probability(0, ngram) / compute_probability(1, ngram))
        for ngram in extract_trigrams("a e e d a b c c")
    ]
    assert log_likelihood_ratios(models, pa.array(["a e e d a b c c"]))[
        0
    ].as_py() == pytest.approx(np.mean(expected))


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    rng = random.Random(4)
    long_clean = " ".join(generate_text(rng) for _ in range(3000))
    toxic_ending = (
        long_clean
        + " "
        + " ".join(generate_text(rng, *["zorg"] * 6) for _ in range(3000))
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, long_clean),
        (4, "apple pie"),
        (4, "apple pie"),
    ]
    documents_df = with_conflicting_columns(
        create_documents(spark, [*clean_rows, (5, toxic_ending)])
    )
    assert model.keep_clean(documents_df).columns == documents_df.columns
    assert collect_multiset(
        model.keep_clean(documents_df).select("doc_id", "text")
    ) == Counter(clean_rows)
    assert score_texts(spark, model, [None, "", "?!"]) == [0, 0, 0]


@pytest.mark.parametrize("rows", [[], [(1, "only clean", 0), (2, "examples here", 0)]])
def test_predicts_clean_when_trained_without_toxic_examples(spark, rows):
    labelled_df = create_documents(spark, rows, LABELLED_SCHEMA)
    assert (
        0
        < score_texts(spark, fit_toxicity(labelled_df, labelled_df), ["any text"])[0]
        < 0.5
    )


def test_query_is_accurate_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    scored_rows = queries.toxicity_scores(spark, folder).collect()
    labels = dict(generated_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    }
    assert not held_out.keys() & {
        row.doc_id for row in queries.training_labels(spark, folder).collect()
    }
    confusion_matrix = Counter(
        (labels[doc_id], predicted) for doc_id, predicted in held_out.items()
    )
    # The F1 threshold allows for label noise: about 5% of the documents labelled toxic contain no toxic word.
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.95
    )
    assert confusion_matrix[0, 1] < 0.005 * confusion_matrix[0, 0]
