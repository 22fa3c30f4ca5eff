"""Queries that run the corpus operators on a directory of Parquet tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.embedding_dedup import link_embeddings
from orderloom.llm.jaccard import JaccardJoin
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.mixing import MixConfig, allocate_copies
from orderloom.llm.neighbours import NeighbourSearch
from orderloom.llm.packing import pack_documents
from orderloom.llm.suffix_dedup import remove_repeated_substrings
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.toxicity import fit_toxicity
from orderloom.sources.tables import table_path

CONTEXT_TOKENS = 1024
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity of at least 0.75 on five-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    return count_tokens(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    allocations = allocate_copies(read_corpus_table(spark, data_dir), TRAINING_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def piece_placements(documents: DataFrame) -> DataFrame:
    """Pack `documents` and return each piece's placement, token id checksum and token ids."""
    pieces = pack_documents(documents, capacity=CONTEXT_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return piece_placements(read_corpus_table(spark, data_dir)).drop("ids")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split. One fifth of the ids are held out for testing."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir)
    score = fit_toxicity(documents, training_labels(spark, data_dir)).score(
        spark, F.col("text")
    )
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, using a cosine similarity of at least 0.93."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts (100-byte minimum) and a hash of the remaining text."""
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of lines duplicated from earlier documents and a hash of the remaining text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return dedup_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourSearch().search(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0)
    )
