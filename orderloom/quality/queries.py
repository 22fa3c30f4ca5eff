"""Audit queries over a folder of Parquet exports. Amounts are returned as doubles."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.numbers import decimals_as_doubles
from orderloom.quality import members, orders, profiles
from orderloom.sources.tables import read_table
from orderloom.warehouse.star import LiveStar
from orderloom.warehouse.systems import ACCESS, SQL

UNTYPED_TABLES = (
    "access_customers",
    "access_employees",
    "access_orders",
    "access_order_details",
)
COERCED_DATES = ["order_date", "shipped_date"]
COERCED_COLUMNS = {
    "access_orders": [*COERCED_DATES, "shipping_fee"],
    "access_order_details": ["quantity", "unit_price"],
}


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's customer, employee, order and line counts, and the year range of its orders."""
    return profiles.audit_sources(LiveStar.from_exports(spark, folder))


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the `access` tables and infer its type."""
    return profiles.profile_columns(
        {table: read_table(spark, folder, table) for table in UNTYPED_TABLES}
    )


def coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the `access` dates and amounts that are coerced to null or zero on load."""
    tables = {
        table: read_table(spark, folder, table).select(*columns)
        for table, columns in COERCED_COLUMNS.items()
    }
    return profiles.audit_coercion(tables, COERCED_DATES)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each source's orders and line revenue against the fact table."""
    return decimals_as_doubles(
        orders.reconcile_revenue(LiveStar.from_exports(spark, folder))
    )


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that have lines but no header."""
    return decimals_as_doubles(
        orders.orphan_lines(LiveStar.from_exports(spark, folder))
    )


def order_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag orders that would distort the KPIs, with one row per violated rule."""
    return orders.quality_flags(LiveStar.from_exports(spark, folder))


def cross_source_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that are likely duplicated across the two source systems."""
    return decimals_as_doubles(
        orders.find_cross_source_duplicates(
            LiveStar.from_exports(spark, folder), (SQL, ACCESS)
        )
    )


def employee_misattribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each employee's metrics under the per-source lookup and the legacy id-only lookup."""
    return decimals_as_doubles(
        members.employee_misattribution(LiveStar.from_exports(spark, folder))
    )


def idle_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers and employees with no orders in the fact table."""
    return members.idle_members(LiveStar.from_exports(spark, folder))
