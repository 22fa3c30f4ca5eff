"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import corpus_pipeline
from orderloom.llm.runtime import store
from tests.llm.corpus import create_documents, random_words, with_conflicting_columns
from tests.llm.test_packing import assert_round_trip
from tests.llm.test_toxicity import generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Every page ends with this line"


def write_tables(spark, folder, texts: list[tuple], toxic_ids: range) -> str:
    rows = [
        (
            n,
            text,
            None,
            ("a", "b", None)[(n or 0) % 3],
            None if text is None else len(text),
        )
        for n, text in texts
    ]
    with_conflicting_columns(create_documents(spark, rows, SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in texts]
    create_documents(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng, toxic_ids = random.Random(1), range(200, 240)
    original = random_words(rng, 30_000)
    # "zorg" is an insult made up for the test.
    texts = [
        (n, f"{generate_text(rng, *['zorg'] * 3 * (n in toxic_ids))}\n{FOOTER}")
        for n in range(240)
    ]
    texts += [
        (300, " ".join(original)),
        (301, " ".join(original[100:])),
        (302, None),
        (303, ""),
        (None, "no id"),
    ]
    folder = write_tables(spark, tmp_path, [*texts, texts[5]], toxic_ids)

    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            documents_df.dtypes
            == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        )
        documents_df = store(stage(spark, documents_df, folder), name)
        stage_outputs.append(documents_df.collect())
    non_toxic, line_deduped, doc_deduped, mixed, pieces = stage_outputs

    expected_ids = Counter(
        doc_id for doc_id, _ in [*texts, texts[5]] if doc_id not in toxic_ids
    )
    assert (
        Counter(row.doc_id for row in non_toxic)
        == Counter(row.doc_id for row in line_deduped)
        == expected_ids
    )
    assert [row.doc_id for row in line_deduped if FOOTER in (row.text or "")] == [0]
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.text is not None
    )
    assert Counter(row.doc_id for row in doc_deduped) == expected_ids - Counter([301])
    assert set(mixed) <= set(doc_deduped)
    small_source_rows = [row for row in doc_deduped if row.source != "a"]
    assert Counter(row for row in mixed if row.source != "a") == Counter(
        small_source_rows * 2
    )
    assert_round_trip(pieces, [(row.doc_id, row.text) for row in mixed], 1024)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], range(0))).count()
        == 0
    )
