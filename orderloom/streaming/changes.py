"""Streaming jobs for the order change data capture (CDC) feed, which contains late and duplicate updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.versioned import VersionedTable
from orderloom.streaming.batches import (
    merge_batch_aggregates,
    start_idempotent_stream,
    upsert_stream,
)
from orderloom.warehouse.incremental import latest_updates
from orderloom.warehouse.staging import delivered_flag
from orderloom.warehouse.star import status_label


def track_order_state(
    updates: DataFrame, state_table: VersionedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each changed order's latest state into a table keyed by `order_id`. Deletions are soft deletes."""
    status = F.when(F.col("is_deleted"), "Deleted").otherwise(
        status_label(delivered_flag(F.col("shipped_date")))
    )
    state_columns = ("customer_id", "employee_id", "order_date", "shipped_date")
    latest_states = latest_updates(updates).select(
        "order_id", "update_id", "changed_at", *state_columns, status.alias("status")
    )
    return upsert_stream(state_table, latest_states, trigger_interval)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears. Rows that share a key must be exact duplicates.

    `dropDuplicates` would shuffle every duplicate to one task, whereas an aggregation combines them map-side. In a
    stream, `current_timestamp` is the batch timestamp recorded in the checkpoint, so replays are deterministic.
    """
    value_columns = [column for column in stream.columns if column != key]
    deduplicated = (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(key)
        .agg(
            *(F.max(column).alias(column) for column in value_columns),
            (F.min("_batch") == F.max("_batch")).alias("_new")
        )
    )
    return deduplicated.filter("_new").drop("_new")


def track_daily_changes(
    updates: DataFrame,
    summary_table: VersionedTable,
    late_after_hours: int = 24,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of updates, deletions and late exports per change date, deduplicated by `update_id`."""
    is_late = F.col("exported_at") > F.col("changed_at") + F.make_dt_interval(
        hours=F.lit(late_after_hours)
    )
    unique_updates = deduplicate_stream(
        updates.select("update_id", "changed_at", "exported_at", "is_deleted"),
        "update_id",
    )
    metrics = unique_updates.select(
        F.col("changed_at").cast("date").alias("change_day"),
        F.lit(1).alias("updates"),
        F.col("is_deleted").cast("int").alias("deletions"),
        is_late.cast("int").alias("late_updates"),
        F.col("exported_at").alias("last_exported_at"),
    )
    aggregations = {
        "updates": F.sum,
        "deletions": F.sum,
        "late_updates": F.sum,
        "last_exported_at": F.max,
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch_aggregates(
            summary_table, batch, ["change_day"], aggregations, batch_id
        )

    return start_idempotent_stream(
        summary_table, metrics, write_batch, trigger_interval
    )
