"""Rebuild the stored warehouse: the customer, employee and date dimensions, the order fact table and its rejects."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from orderloom.functions.numbers import MONEY
from orderloom.plans.extract import WAREHOUSE_INPUTS
from orderloom.plans.stage import staged_name
from orderloom.quality.profiles import audit_measures
from orderloom.sources.csv_files import read_export
from orderloom.sources.layers import Layer
from orderloom.sources.line_files import LINE_COLUMNS, find_line_file
from orderloom.sources.tables import create_small_dataframe
from orderloom.warehouse.conform import Feed, Source
from orderloom.warehouse.dimensions import build_date_dimension
from orderloom.warehouse.star import LiveStar
from orderloom.warehouse.systems import ACCESS, SQL, access_source, sql_source

# The columns used to compute each warehouse table's audit metrics.
AUDITED_TABLES = {
    "dim_customers": {"key": "customer_key"},
    "dim_employees": {"key": "employee_key"},
    "fact_orders": {"key": "fact_key", "date": "date", "revenue": "revenue"},
    "dim_date": {"date": "date"},
}
AUDIT_SCHEMA = f"table_name string, row_count bigint, max_key bigint, min_year int, max_year int, total_revenue {MONEY}"
# The header substring that identifies the order id column in each system's order-line file.
ORDER_ID_HEADERS = {SQL: "orderid", ACCESS: "order id"}


def read_stored_sources(
    spark: SparkSession, raw_folder: str, staged_folder: str
) -> tuple[Source, Source]:
    """Load `sql` from its raw CSV exports and `access` from its staged tables, each with its raw order lines if any."""

    def read_raw(table: str) -> DataFrame:
        path = Layer(spark, f"{raw_folder}/{SQL}").require(
            f"{WAREHOUSE_INPUTS[table]}.csv"
        )
        return read_export(spark, path, f"{SQL}_{table}")

    def read_staged(table: str) -> DataFrame:
        return Layer(spark, staged_folder).read(staged_name(table))

    def read_lines(system: str) -> DataFrame:
        return find_line_file(
            spark, f"{raw_folder}/{system}", ORDER_ID_HEADERS[system]
        ).rows

    def build_line_feed(system: str) -> Feed:
        return Feed(
            partial(read_lines, system), {column: column for column in LINE_COLUMNS}
        )

    sql = sql_source(read_raw, build_line_feed(SQL))
    feeds = {
        table: replace(getattr(sql, table), read_once=True)
        for table in ("customers", "employees", "orders")
    }
    return replace(sql, **feeds), access_source(read_staged, build_line_feed(ACCESS))


def refresh_warehouse(star: LiveStar, warehouse_folder: str) -> DataFrame:
    """Overwrite the four star schema tables and the `fact_rejects` quarantine, and return audit metrics for the four.

    Surrogate keys shift when names or orders change, so the tables are always replaced together. They are computed
    before the first write, so invalid input fails the job and leaves the previous warehouse intact.
    """
    fact_df, rejects_df = star.fact_and_rejects()
    tables = {**star.dimension_tables(), "fact_orders": fact_df}
    observations = {name: Observation() for name in AUDITED_TABLES}

    def build_audited_table(name: str) -> DataFrame:
        df = build_date_dimension(fact_df) if name == "dim_date" else tables[name]
        return df.observe(observations[name], *audit_measures(**AUDITED_TABLES[name]))

    table_builders = {
        name: partial(build_audited_table, name) for name in AUDITED_TABLES
    }
    Layer(star.spark, warehouse_folder).replace_tables(
        {**table_builders, "fact_rejects": rejects_df}
    )
    return create_small_dataframe(
        star.spark,
        [(name, *obs.get.values()) for name, obs in observations.items()],
        AUDIT_SCHEMA,
    )
