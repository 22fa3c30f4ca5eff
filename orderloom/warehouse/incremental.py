"""Incremental updates to a stored warehouse. Assigned surrogate keys are stable and never reused."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import look_up_batch, build_key_prefilter
from orderloom.operators.ordering import number_rows
from orderloom.sources.scratch import materialize
from orderloom.sources.versioned import DELETED_COLUMN, VersionedTable
from orderloom.warehouse.conform import Source
from orderloom.warehouse.dimensions import (
    CUSTOMERS,
    EMPLOYEES,
    Dimension,
    DimensionBuilder,
)
from orderloom.warehouse.facts import (
    FACT_COLUMNS,
    resolve_orders,
    aggregate_order_lines,
    fill_missing_revenue,
)
from orderloom.warehouse.star import LiveStar
from orderloom.warehouse.systems import SQL, conform_sql_orders

ORDER_STATE = ("is_deleted", "customer_id", "employee_id", "order_date", "shipped_date")


def last_key(table: VersionedTable) -> int:
    """Return the table's key high-water mark, including deleted rows. Every merge records it in the version notes."""
    notes = table.require().notes
    return (
        notes["last_key"]
        if "last_key" in notes
        else table.read().agg(F.zeroifnull(F.max(*table.key))).first()[0]
    )


def merge_source(
    table: VersionedTable,
    dimension: Dimension,
    source: Source,
    outranked_by: Collection[str] = (),
) -> DataFrame:
    """Upsert a source into a stored dimension that is keyed by its surrogate key.

    An existing name keeps its key and is updated with the source's surviving record, unless its stored record is from
    one of the sources in `outranked_by`. New names get the next keys in name order. Returns the stored members with
    the `action` taken: 'inserted', 'updated' or 'unchanged'.
    """
    max_key = last_key(table)
    stored = table.read().select(
        dimension.match,
        dimension.key,
        F.col("source").isin(*outranked_by).alias("stays"),
    )
    incoming = DimensionBuilder(dimension, [source]).members.join(
        stored, dimension.match, "left"
    )
    incoming = materialize(incoming, "arrived")
    updated = incoming.filter(~F.col("stays")).select(
        dimension.key, *dimension.member_columns
    )
    new_members = incoming.filter(F.isnull(dimension.key)).select(
        *dimension.member_columns
    )
    inserted = number_rows(new_members, dimension.key, [dimension.match], max_key)
    merged = table.read(
        table.merge(updated.unionByName(inserted), last_key=max_key + inserted.count())
    )

    flagged = merged.join(
        updated.select(dimension.key, F.lit(True).alias("updated")),
        dimension.key,
        "left",
    )
    action = F.when(F.col(dimension.key) > max_key, "inserted").when(
        F.col("updated"), "updated"
    )
    return flagged.select(
        *merged.columns, action.otherwise("unchanged").alias("action")
    )


def store_fact(star: LiveStar, folder: str) -> VersionedTable:
    """Write a star's facts to a versioned table that supports order upserts."""
    orders = resolve_orders(star.orders, star.order_revenue, *star.key_lookups)
    facts = star.numbered(
        orders.select(*FACT_COLUMNS).dropna(subset=[CUSTOMERS.key, EMPLOYEES.key])
    )
    table = VersionedTable(star.spark, folder, ["fact_key"])
    table.replace(facts, last_key=facts.count())
    return table


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order, by `changed_at` and then `update_id`. Also supports streaming input."""
    latest = F.max(F.struct("changed_at", "update_id", *ORDER_STATE))
    return (
        updates.groupBy("order_id")
        .agg(latest.alias("latest"))
        .select("order_id", "latest.*")
    )


def _get_latest_states(fact: VersionedTable, updates: DataFrame) -> DataFrame:
    """Persist and return the latest state across all batches for each order in this batch, including deletions."""
    state_table = VersionedTable(
        fact.spark,
        f"{fact.folder}/updates-to-{fact.require().origin:08d}",
        ["order_id"],
    )
    states = updates.select("order_id", "changed_at", "update_id", *ORDER_STATE)
    if state_table.current():
        states = states.unionByName(
            state_table.read(narrow=build_key_prefilter(updates, ["order_id"]))
        )
    states = materialize(latest_updates(states), "states")
    state_table.merge(states)
    return states


def apply_order_updates(
    fact: VersionedTable, star: LiveStar, updates: DataFrame
) -> DataFrame:
    """Merge a batch of changed `sql` orders into a stored fact table keyed by `fact_key`, and return the result.

    Updated orders keep their keys, new orders get the next keys in order id order, and orders that are deleted or no
    longer resolve are removed. An update older than one already applied is ignored, so batches may arrive out of
    order. `star` supplies dimension members and revenue. Only the facts, lines and members of the batch's orders are
    shuffled, the order line scan is limited to the batch's id range, and only the affected facts are written.
    """
    # Treat a deleted order as one with a null customer: both are excluded from the fact table.
    customer_id = F.when(~F.col("is_deleted"), F.col("customer_id"))
    states = _get_latest_states(fact, updates)
    orders = conform_sql_orders(states.withColumn("customer_id", customer_id))
    lines = star.lines_around(*states.agg(F.min("order_id"), F.max("order_id")).first())
    filter_to_batch = build_key_prefilter(orders, ["orderid"])
    is_sql = F.col("source") == SQL
    stored_keys = fact.read(
        narrow=lambda facts: filter_to_batch(facts.filter(is_sql))
    ).select("orderid", "fact_key")
    revenue = aggregate_order_lines(filter_to_batch(lines.filter(is_sql))).select(
        "orderid", "revenue"
    )
    changes = look_up_batch(orders, *star.key_lookups).join(
        stored_keys, "orderid", "left"
    )
    changes = fill_missing_revenue(changes.join(revenue, "orderid", "left"))
    is_unresolved = F.isnull(CUSTOMERS.key) | F.isnull(EMPLOYEES.key)
    changes = materialize(
        changes.select("fact_key", *FACT_COLUMNS, is_unresolved.alias(DELETED_COLUMN)),
        "changed",
    )

    max_key = last_key(fact)
    new_facts = changes.filter(F.isnull("fact_key") & ~F.col(DELETED_COLUMN)).drop(
        "fact_key"
    )
    inserted = number_rows(
        new_facts, "fact_key", [F.col("orderid").cast("long")], max_key
    )
    matched = changes.filter(F.col("fact_key").isNotNull())
    return fact.read(
        fact.merge(matched.unionByName(inserted), last_key=max_key + inserted.count())
    )
