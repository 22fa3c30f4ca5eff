"""Helpers for reading file streams and applying each micro-batch to a versioned table exactly once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.tables import SCHEMAS
from orderloom.sources.versioned import VersionedTable


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name].ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def has_batch(table: VersionedTable, batch_id: int) -> bool:
    """Whether the table already holds a batch, as it does when a stream stopped just after storing it."""
    version = table.current()
    return version is not None and version.notes.get("batch_id", -1) >= batch_id


def start_idempotent_stream(
    table: VersionedTable,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` for each micro-batch not yet committed to the table.

    `write_batch` must record the `batch_id` in the version's notes. The query runs every `trigger_interval`, such as
    "1 minute", or until all available data is processed if no interval is given. The checkpoint is stored in the
    table's folder because batch ids are only meaningful for that pairing of table and checkpoint.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            # Spark only commits a batch's state when the batch is consumed, so write it to the noop sink.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{table.folder}/_checkpoint").start()


def upsert_stream(
    table: VersionedTable, changed_rows: DataFrame, trigger_interval: str | None
) -> StreamingQuery:
    """Upsert the rows updated by each micro-batch of a streaming aggregation into a keyed table."""
    return start_idempotent_stream(
        table,
        changed_rows,
        lambda batch, batch_id: table.merge(batch, batch_id=batch_id),
        trigger_interval,
    )


def merge_batch_aggregates(
    summary_table: VersionedTable,
    metrics: DataFrame,
    group_by: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    batch_id: int,
) -> None:
    """Merge a micro-batch's metrics into a summary table, combining each column with its aggregate function."""
    if summary_table.current():
        metrics = metrics.unionByName(summary_table.read())
    merged = metrics.groupBy(*group_by).agg(
        *(agg_fn(column).alias(column) for column, agg_fn in aggregations.items())
    )
    summary_table.replace(merged, batch_id=batch_id)
