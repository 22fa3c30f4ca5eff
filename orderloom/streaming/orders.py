"""Streaming ingestion of orders and order lines. There is no watermark, so late data is never dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.numbers import money_sum
from orderloom.operators.joins import look_up_batch
from orderloom.session import run_all
from orderloom.sources.scratch import materialize_bucketed
from orderloom.sources.versioned import VersionedTable
from orderloom.streaming.batches import (
    merge_batch_aggregates,
    has_batch,
    start_idempotent_stream,
    upsert_stream,
)
from orderloom.warehouse.dimensions import CUSTOMERS, EMPLOYEES
from orderloom.warehouse.facts import (
    FACT_COLUMNS,
    REJECT_COLUMNS,
    reject_reason,
    fill_missing_revenue,
)
from orderloom.warehouse.star import MEASURE_SUMS, LiveStar, StoredStar
from orderloom.warehouse.systems import conform_access_orders, conform_sql_orders


def conform_order_streams(sql_orders: DataFrame, access_orders: DataFrame) -> DataFrame:
    """Conform both systems' order header streams to the common schema and union them."""
    return conform_sql_orders(sql_orders).unionByName(
        conform_access_orders(access_orders)
    )


def _build_batch_resolver(
    star: LiveStar, labels: set[str], how: str
) -> Callable[[DataFrame], DataFrame]:
    """Materialize the dimension lookups and order revenue once, and return a function that joins a batch to them.

    Only the batch is shuffled. Order revenue is bucketed and sorted, and each batch reads only its own id range.
    """
    join_keys = ["source", "orderid"]
    dimension_lookups, revenue = run_all(
        star.spark,
        lambda: star.stored_lookups(labels, how),
        lambda: materialize_bucketed(
            star.order_revenue.select(*join_keys, "revenue"), "revenue", join_keys
        ),
    )

    def resolve_batch(batch: DataFrame) -> DataFrame:
        in_range = F.lit(False)
        for source, min_id, max_id in (
            batch.groupBy("source").agg(F.min("orderid"), F.max("orderid")).collect()
        ):
            in_range |= (F.col("source") == source) & F.col("orderid").between(
                min_id, max_id
            )
        orders = look_up_batch(batch, *dimension_lookups).hint("shuffle_hash")
        return fill_missing_revenue(
            orders.join(revenue.filter(in_range), join_keys, "left")
        )

    return resolve_batch


def load_facts(
    orders: DataFrame,
    star: LiveStar,
    fact_table: VersionedTable,
    quarantine_table: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of conformed orders to the fact table, quarantining those that fail a dimension lookup.

    Dimensions and order lines are a snapshot of `star` taken when the stream starts.
    """
    surrogate_keys = (CUSTOMERS.key, EMPLOYEES.key)
    resolve_batch = _build_batch_resolver(star, set(surrogate_keys), "left")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        resolved = (
            resolve_batch(batch)
            .withColumn("reason", reject_reason(*surrogate_keys))
            .persist()
        )
        try:
            # Write the fact table last, because its commit marks the batch as complete.
            if not has_batch(quarantine_table, batch_id):
                quarantine_table.append(
                    resolved.dropna(subset="reason").select(*REJECT_COLUMNS),
                    batch_id=batch_id,
                )
            fact_table.append(
                resolved.filter(F.isnull("reason")).select(*FACT_COLUMNS),
                batch_id=batch_id,
            )
        finally:
            resolved.unpersist()

    return start_idempotent_stream(fact_table, orders, write_batch, trigger_interval)


def track_monthly_kpis(
    orders: DataFrame,
    star: LiveStar,
    summary_table: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain KPIs by order month and customer country from a stream of conformed orders."""
    group_by = ("period", "country")
    resolve_batch = _build_batch_resolver(star, {"country"}, "inner")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch_aggregates(
            summary_table,
            StoredStar(resolve_batch(batch)).totals(*group_by),
            group_by,
            MEASURE_SUMS,
            batch_id,
        )

    return start_idempotent_stream(summary_table, orders, write_batch, trigger_interval)


def track_order_revenue(
    headers: DataFrame,
    lines: DataFrame,
    totals_table: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of `sql` order totals, keyed by `order_id`, from the order header and order line streams.

    The streams are unioned and aggregated instead of joined. This keeps one small state row per order rather than
    every line, and pre-aggregates the lines of the standing order (a hot key) before the shuffle.
    """
    events = headers.select(
        "order_id", F.struct("customer_id", "order_date").alias("header")
    ).unionByName(
        lines.select(
            "order_id", (F.col("unit_price") * F.col("quantity")).alias("amount")
        ),
        allowMissingColumns=True,
    )
    orders = events.groupBy("order_id").agg(
        F.max("header").alias("header"),
        F.count_if(F.isnull("header")).alias("line_count"),
        money_sum("amount").alias("revenue"),
    )
    orders_with_header = orders.filter(F.col("header").isNotNull()).select(
        "order_id", "header.*", "line_count", "revenue"
    )
    return upsert_stream(totals_table, orders_with_header, trigger_interval)
