"""Queries that build warehouse tables and intermediate results from Parquet exports. Amounts are doubles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import decimals_as_doubles, money_sum
from orderloom.operators.groups import union_all
from orderloom.sources.layers import Layer
from orderloom.sources.scratch import scratch_path
from orderloom.sources.tables import read_table
from orderloom.sources.versioned import VersionedTable
from orderloom.warehouse import staging
from orderloom.warehouse.backfill import (
    PARTITION_COLUMN,
    UNDATED_PARTITION,
    YearlyBackfill,
)
from orderloom.warehouse.dimensions import (
    CUSTOMERS,
    EMPLOYEES,
    DimensionBuilder,
    KeyMode,
    build_date_dimension,
    flag_collisions,
)
from orderloom.warehouse.facts import FACT_COLUMNS
from orderloom.warehouse.history import OrderHistory
from orderloom.warehouse.incremental import (
    apply_order_updates,
    merge_source,
    store_fact,
)
from orderloom.warehouse.star import LiveStar
from orderloom.warehouse.systems import read_sources


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `access` customers in the staging schema."""
    return staging.stage_customers(read_table(spark, folder, "access_customers"))


def stage_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `access` employees in the staging schema."""
    return staging.stage_employees(read_table(spark, folder, "access_employees"))


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `access` orders in the staging schema."""
    return decimals_as_doubles(
        staging.stage_orders(read_table(spark, folder, "access_orders"))
    )


def customer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return conformed customer records from both sources, before deduplication."""
    return LiveStar.from_exports(spark, folder).customers.candidates.select(
        *CUSTOMERS.member_columns
    )


def employee_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return conformed employee records from both sources, before deduplication."""
    return LiveStar.from_exports(spark, folder).employees.candidates.select(
        *EMPLOYEES.member_columns
    )


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension, with one row per normalised company name."""
    return LiveStar.from_exports(spark, folder).customers.table


def dim_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Build the employee dimension, with one row per normalised full name."""
    return LiveStar.from_exports(spark, folder).employees.table


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension, with one row per day from the first to the last order in the fact table."""
    return build_date_dimension(LiveStar.from_exports(spark, folder).facts("date"))


def customer_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map every customer id to its surrogate key, including merged duplicates."""
    return LiveStar.from_exports(spark, folder).customers.crosswalk()


def employee_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map every employee id to its surrogate key, flagging ids that refer to different people across sources."""
    return flag_collisions(
        LiveStar.from_exports(spark, folder).employees.crosswalk().drop("is_survivor"),
        EMPLOYEES,
    )


def legacy_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer id and employee id to a dimension member using the legacy id-only lookup."""
    star = LiveStar.from_exports(spark, folder, KeyMode.LEGACY)
    employees, customers = star.member_lookups({CUSTOMERS.key, EMPLOYEES.key})
    return union_all(
        lookup.table.toDF("source_id", "member_key")
        .dropna()
        .select(F.lit(dimension).alias("dimension"), "*")
        for dimension, lookup in {"customer": customers, "employee": employees}.items()
    )


def order_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return conformed order headers from both sources."""
    return LiveStar.from_exports(spark, folder).orders


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines from both sources with their gross amount."""
    return decimals_as_doubles(LiveStar.from_exports(spark, folder).lines)


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gross revenue of every order that has lines."""
    totals = LiveStar.from_exports(spark, folder).order_revenue
    return decimals_as_doubles(
        totals.select("source", "orderid", "line_count", "revenue")
    )


def resolved_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order header with its revenue and surrogate keys. Keys are null for unmatched ids."""
    return decimals_as_doubles(
        LiveStar.from_exports(spark, folder).judged_orders(*FACT_COLUMNS).drop("reason")
    )


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact table, resolving customers and employees within each order's own source."""
    return decimals_as_doubles(LiveStar.from_exports(spark, folder).fact_table())


def fact_orders_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact table using the legacy id-only lookup."""
    return decimals_as_doubles(
        LiveStar.from_exports(spark, folder, KeyMode.LEGACY).fact_table()
    )


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orders rejected from the fact table to a quarantine table and return its contents."""
    quarantine = Layer(spark, scratch_path(spark, "quarantine"))
    quarantine.replace_tables(
        {"fact_rejects": LiveStar.from_exports(spark, folder).rejects()}
    )
    return decimals_as_doubles(quarantine.read("fact_rejects"))


def dim_customers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension from `access`, upsert `sql` into it and return the result."""
    sql, access = read_sources(spark, folder)
    table = VersionedTable(spark, scratch_path(spark, CUSTOMERS.table), [CUSTOMERS.key])
    table.replace(DimensionBuilder(CUSTOMERS, [access]).table)
    return merge_source(table, CUSTOMERS, sql)


def fact_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table, merge the `sql` order updates into it and return the result."""
    star = LiveStar.from_exports(spark, folder)
    fact = store_fact(star, scratch_path(spark, "fact_orders"))
    return decimals_as_doubles(
        apply_order_updates(fact, star, read_table(spark, folder, "sql_order_updates"))
    )


def fact_backfill_by_year(
    spark: SparkSession, folder: str, stop_before: int = 2021, reload_year: int = 2022
) -> DataFrame:
    """Summarise each yearly partition after a backfill that stops early, resumes, and then reloads one year."""
    star = LiveStar.from_exports(spark, folder)
    backfill = YearlyBackfill(spark, scratch_path(spark, "fact_orders"))
    backfill.prepare(star.fact_table())
    backfill.load(
        year
        for year in backfill.years()
        if year != UNDATED_PARTITION and int(year) < stop_before
    )
    backfill.resume(star.fact_table)
    backfill.load([reload_year])
    partition_stats = (
        backfill.read()
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("delivered").alias("delivered"),
            money_sum("revenue").alias("total_revenue"),
            F.min("fact_key").alias("min_fact_key"),
            F.max("fact_key").alias("max_fact_key"),
        )
    )
    return decimals_as_doubles(partition_stats)


def order_version_history(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Return every version of each `sql` order, after merging its updates in batches by export date."""
    history = OrderHistory(spark, scratch_path(spark, "order_history"))
    history.start(read_table(spark, folder, "sql_orders"))
    updates = read_table(spark, folder, "sql_order_updates")
    export_day = F.unix_date(F.col("exported_at").cast("date"))
    first_day, last_day = updates.agg(
        F.zeroifnull(F.min(export_day)), F.zeroifnull(F.max(export_day))
    ).first()
    days_per_batch = (last_day - first_day) // num_batches + 1
    for batch_start in range(first_day, last_day + 1, days_per_batch):
        history.merge(
            updates.filter(
                export_day.between(batch_start, batch_start + days_per_batch - 1)
            )
        )
    return history.versions.read()
