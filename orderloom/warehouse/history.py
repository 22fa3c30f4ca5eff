"""SCD Type 2 history of `sql` orders, with a validity interval per version for point-in-time reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import build_key_prefilter
from orderloom.operators.ordering import running_totals
from orderloom.sources.scratch import materialize
from orderloom.sources.versioned import VersionedTable
from orderloom.warehouse.incremental import ORDER_STATE

VERSION_COLUMNS = (
    "order_id",
    "version",
    "update_id",
    "valid_from",
    "valid_to",
    *ORDER_STATE,
)

_STATE_COLUMNS = ("order_id", "update_id", "valid_from", *ORDER_STATE)
_VERSION_ORDER = ["valid_from", "update_id"]


def _build_versions(states: DataFrame) -> DataFrame:
    """Build versions from each order's full state history, dropping consecutive duplicate states.

    An order with many updates is distributed across multiple tasks.
    """
    events = states.withColumn(
        "moment", F.struct(*_VERSION_ORDER, F.struct(*ORDER_STATE).alias("state"))
    )
    with_previous = running_totals(
        events, ["order_id"], _VERSION_ORDER, "place", {}, {"before": "moment"}
    )
    state_changes = with_previous.filter(
        ~F.col("before.state").eqNullSafe(F.col("moment.state"))
    ).select(*_STATE_COLUMNS)
    versions = running_totals(
        state_changes, ["order_id"], _VERSION_ORDER, "version", {}
    )
    end_times = versions.select("order_id", F.col("version") - 1, "valid_from").toDF(
        "order_id", "version", "valid_to"
    )
    return versions.join(end_times, ["order_id", "version"], "left").select(
        *VERSION_COLUMNS
    )


class OrderHistory:
    """The stored `versions` of all orders and the full log of their `updates`.

    Every update is retained because a late-arriving one can turn a previous no-op update into a state change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = VersionedTable(
            spark, f"{folder}/versions", ["order_id", "version"]
        )
        self.updates = VersionedTable(
            spark, f"{folder}/updates", ["order_id", "update_id"]
        )

    def start(self, orders: DataFrame) -> None:
        """Initialize the history with each order header as version 1, with a null (unknown) `valid_from`."""
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        initial_values = {
            "version": F.lit(1).cast("long"),
            "update_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
        versions = orders.withColumns(
            {**initial_values, "valid_from": null_timestamp, "valid_to": null_timestamp}
        ).select(*VERSION_COLUMNS)
        self.updates.replace(versions.select(*_STATE_COLUMNS).limit(0))
        self.versions.replace(versions)

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of updates into the history, handling late and duplicate updates. Rerun it if interrupted.

        Only the orders in the batch are recomputed, and only the versions that changed are written.
        """
        self.updates.merge(
            updates.withColumnRenamed("changed_at", "valid_from")
            .select(*_STATE_COLUMNS)
            .distinct()
        )
        batch_filter = build_key_prefilter(updates, ["order_id"])
        existing_versions = materialize(
            self.versions.read(narrow=batch_filter), "versions"
        )
        headers = existing_versions.filter(F.isnull("update_id")).select(
            *_STATE_COLUMNS
        )
        self.versions.merge(
            _build_versions(
                headers.unionByName(self.updates.read(narrow=batch_filter))
            ).exceptAll(existing_versions)
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the orders, excluding those that were deleted as of `timestamp`."""
        as_of_time = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = F.col("valid_from") <= as_of_time
        has_ended = F.col("valid_to") <= as_of_time
        is_effective = F.coalesce(has_started, F.lit(True)) & ~F.coalesce(
            has_ended, F.lit(False)
        )
        return self.versions.read().filter(is_effective & ~F.col("is_deleted"))
