"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES contains documents.parquet and labels.parquet. Each stage consumes the previous stage's output and is
materialised before the next one starts. Null and empty texts pass through every stage and become a single end-of-text
token; see each operator's docstring for other edge cases. All stages except the last preserve their input columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.jaccard import JaccardJoin
from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.mixing import mix_documents
from orderloom.llm.queries import (
    TRAINING_MIX,
    piece_placements,
    read_corpus_table,
    training_labels,
)
from orderloom.llm.runtime import store
from orderloom.llm.toxicity import fit_toxicity
from orderloom.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop documents that score 0.5 or higher."""
    return fit_toxicity(docs, training_labels(spark, sf_dir)).keep_clean(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each only in its first document, and recompute `n_chars` if present."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return JaccardJoin().keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix. Copies keep the original id."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and pack its chunks, with their token ids, into 1,024-token sequences."""
    return piece_placements(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the materialised packed chunks."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
