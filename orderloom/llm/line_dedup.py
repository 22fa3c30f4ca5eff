"""Dropping lines that an earlier document already holds. Built from DataFrame functions alone.

Line hashes are range-partitioned and sorted by document and position, so that each hash's first document streams by
ahead of the others. What comes back is not text but a run-length coded keep bitmap for each document that loses
lines: the lengths of its alternating runs of kept and dropped lines, starting with kept ones. `[2, 1]` keeps two
lines, drops the third, and keeps whatever follows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.runtime import join_document_results, store, materialize_with_metrics
from orderloom.session import shuffle_partitions

WHITESPACE = " \t\n\x0b\x0c\r"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A line is a hot key if its occurrences would fill more than this fraction of a range partition.
HOT_KEY_PARTITION_FRACTION = 0.25
# Number of lines sampled per shuffle partition to detect hot keys.
SAMPLES_PER_PARTITION = 400

_LINE_HASH_KEYS = ["high", "low"]
_DOCUMENT_KEYS = ["doc_id", "variant"]


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Spark's `lower` is much faster, but is only equivalent for pure ASCII input."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, UPPER_CASE, UPPER_CASE.lower())
    )


def _document_key_columns(id_column: str, text_column: str) -> list[Column]:
    return [
        F.col(id_column).cast("long").alias("doc_id"),
        F.hash(text_column).alias("variant"),
    ]


def _hash_lines(
    documents: DataFrame, min_length: int, id_column: str, text_column: str
) -> DataFrame:
    """Return the 128-bit hash, document keys and position of each normalised line that meets `min_length`."""
    texts = documents.select(
        *_document_key_columns(id_column, text_column), F.col(text_column).alias("text")
    )
    lines = texts.filter(F.col("doc_id").isNotNull()).select(
        *_DOCUMENT_KEYS,
        F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    keyed_lines = lines.filter(F.length(stripped) >= min_length).withColumn(
        "key", _ascii_lower(stripped)
    )
    hash_columns = F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias(
        "low"
    )
    return keyed_lines.select(*hash_columns, *_DOCUMENT_KEYS, "position")


def _find_hot_lines(hashes: DataFrame, line_count: int) -> DataFrame:
    """Return the exact minimum document id of each hot line. At most about four lines per shuffle partition are hot."""
    num_partitions = shuffle_partitions(hashes.sparkSession)
    fraction = min(1.0, SAMPLES_PER_PARTITION * num_partitions / max(line_count, 1))
    threshold = max(
        1.0, fraction * line_count / num_partitions * HOT_KEY_PARTITION_FRACTION
    )
    hot_keys = (
        hashes.sample(fraction, seed=0)
        .groupBy(*_LINE_HASH_KEYS)
        .count()
        .filter(F.col("count") > threshold)
    )
    hot_lines = hashes.join(F.broadcast(hot_keys), _LINE_HASH_KEYS, "left_semi")
    return store(
        hot_lines.groupBy(*_LINE_HASH_KEYS).agg(F.min("doc_id").alias("first_holder")),
        "hot-lines",
    )


def _build_drop_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    """Aggregate the positions of dropped lines into one run-length encoded bitmap per document."""
    positions = F.col("positions")
    next_positions = F.transform(positions, lambda position: position + 1)
    run_ends = F.sort_array(
        F.concat(
            F.array_except(positions, next_positions),
            F.array_except(next_positions, positions),
        )
    )
    run_starts = F.slice(F.array_prepend("flips", 0), 1, F.size("flips"))
    return (
        dropped_lines.groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_set("position").alias("positions"))
        .select(
            *_DOCUMENT_KEYS,
            F.size(positions).cast("long").alias("n_dropped"),
            run_ends.alias("flips")
        )
        .select(
            *_DOCUMENT_KEYS,
            "n_dropped",
            F.zip_with("flips", run_starts, lambda end, start: end - start).alias(
                "runs"
            )
        )
    )


def keep_bitmaps(
    documents: DataFrame,
    min_length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Materialize `doc_id`, `variant` (the text hash), `n_dropped` and `runs` for documents with duplicate lines."""
    hashes = _hash_lines(documents, min_length, id_column, text_column)
    hashes, metrics = materialize_with_metrics(
        hashes, "line-hashes", lines=F.count("*")
    )
    # To avoid skew, also partition hot lines by document id and broadcast their minimum id to every partition.
    flagged = hashes.join(
        F.broadcast(_find_hot_lines(hashes, metrics["lines"])), _LINE_HASH_KEYS, "left"
    )
    salted = flagged.withColumn(
        "lane", F.when(F.col("first_holder").isNotNull(), F.col("doc_id"))
    )
    partitioned = salted.repartitionByRange(*_LINE_HASH_KEYS, "lane")
    window = (
        Window.partitionBy(*_LINE_HASH_KEYS, "lane")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_owner = partitioned.withColumn(
        "owner", F.coalesce("first_holder", F.first("doc_id").over(window))
    )
    return store(
        _build_drop_bitmaps(with_owner.filter(F.col("doc_id") != F.col("owner"))),
        "keep-bitmaps",
    )


def _remove_dropped_lines(text: Column, runs: Column) -> Column:
    keep_mask = F.flatten(
        F.transform(runs, lambda length, index: F.array_repeat(index % 2 == 0, length))
    )
    kept_lines = F.zip_with(
        _split_lines(text),
        keep_mask,
        lambda line, keep: F.when(F.coalesce(keep, F.lit(True)), line),
    )
    return F.when(runs.isNull(), text).otherwise(F.array_join(kept_lines, "\n"))


def _apply_bitmaps(
    documents: DataFrame, min_length: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each cleaned `row` with its line counts. The row is a struct to avoid column name collisions."""
    bitmaps = keep_bitmaps(documents, min_length, id_column, text_column)
    keyed_documents = documents.select(
        *_document_key_columns(id_column, text_column), F.struct("*").alias("row")
    )
    text = F.col("row")[text_column]
    return join_document_results(keyed_documents, bitmaps, _DOCUMENT_KEYS).select(
        F.col("row")
        .withField(text_column, _remove_dropped_lines(text, F.col("runs")))
        .alias("row"),
        F.size(_split_lines(text)).cast("long").alias("n_lines"),
        F.zeroifnull("n_dropped").alias("n_dropped"),
    )


def dedup_lines(
    documents: DataFrame,
    min_length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row with duplicate lines removed, adding `n_lines` (the original count) and `n_dropped`.

    Text is split on line feeds, and lines are compared ignoring surrounding ASCII whitespace and ASCII case. A line of
    at least `min_length` characters is kept only in the document with the smallest id, including any repeats there.

    Null or empty text counts as one empty line and is unchanged. Text with every line removed becomes empty. Rows that
    share an id count as one document and are not deduplicated against each other. Rows with a null id are excluded
    from matching and keep all their lines. Other columns pass through, but existing `n_lines` and `n_dropped` columns
    are overwritten. Cost is linear in text length. Empty input returns an empty DataFrame.
    """
    row_with_counts = (
        F.col("row")
        .withField("n_lines", F.col("n_lines"))
        .withField("n_dropped", F.col("n_dropped"))
    )
    return (
        _apply_bitmaps(documents, min_length, id_column, text_column)
        .select(row_with_counts.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines like `dedup_lines`, but return only the input columns."""
    return _apply_bitmaps(documents, min_length, id_column, text_column).select("row.*")
