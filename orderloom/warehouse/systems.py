"""The wholesaler's two order systems: `sql`, which is typed and takes priority, and manually maintained `access`."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import full_name
from orderloom.sources.tables import read_table
from orderloom.warehouse.conform import Feed, Source, conform_orders
from orderloom.warehouse.staging import STAGING_FUNCTIONS, stage_orders

SQL = "sql"
ACCESS = "access"

LOCATION_COLUMN_MAP = {"country": "country", "city": "city", "region": "region"}
JOB_COLUMN_MAP = {"title": "title", "country": "country"}
LINE_COLUMN_MAP = {
    "orderid": "order_id",
    "unit_price": "unit_price",
    "quantity": "quantity",
}
SQL_ORDER_COLUMN_MAP = {
    "orderid": "order_id",
    "c_ref": "customer_id",
    "e_ref": "employee_id",
    "date": "order_date",
    "shipped": "shipped_date",
}
ACCESS_ORDER_COLUMN_MAP = {
    "orderid": "order_source_id",
    "c_ref": "customer_id_ref",
    "e_ref": "employee_id_ref",
    "date": "orderdate",
    "shipped": "shippeddate",
}


def sql_source(read_raw: Callable[[str], DataFrame], lines: Feed) -> Source:
    """Build the `sql` source from a function that reads its raw "customers", "employees" and "orders"."""
    name = full_name(F.col("first_name"), F.col("last_name"))
    customer_column_map = {
        "customerid": "customer_id",
        "companyname": "company_name",
        **LOCATION_COLUMN_MAP,
    }
    return Source(
        name=SQL,
        rank=1,
        customers=Feed(partial(read_raw, "customers"), customer_column_map),
        employees=Feed(
            partial(read_raw, "employees"),
            {"employeeid": "employee_id", "name": name, **JOB_COLUMN_MAP},
        ),
        orders=Feed(partial(read_raw, "orders"), SQL_ORDER_COLUMN_MAP),
        lines=lines,
    )


def access_source(read_staged: Callable[[str], DataFrame], lines: Feed) -> Source:
    """Build the `access` source from a function that reads its staged "customers", "employees" and "orders"."""
    name = full_name(F.col("firstname"), F.col("lastname"))
    customer_column_map = {
        "customerid": "customer_source_id",
        "companyname": "companyname",
        **LOCATION_COLUMN_MAP,
    }
    return Source(
        name=ACCESS,
        rank=2,
        customers=Feed(partial(read_staged, "customers"), customer_column_map),
        employees=Feed(
            partial(read_staged, "employees"),
            {"employeeid": "employee_source_id", "name": name, **JOB_COLUMN_MAP},
        ),
        orders=Feed(partial(read_staged, "orders"), ACCESS_ORDER_COLUMN_MAP),
        lines=lines,
    )


def read_sources(spark: SparkSession, folder: str) -> tuple[Source, Source]:
    """Read `sql` and `access` from a folder of Parquet exports. Without order lines, orders have zero revenue."""

    def read_raw(table: str) -> DataFrame:
        return read_table(spark, folder, f"{SQL}_{table}")

    def read_staged(table: str) -> DataFrame:
        return STAGING_FUNCTIONS[table](read_table(spark, folder, f"{ACCESS}_{table}"))

    def build_line_feed(source: str) -> Feed:
        return Feed(
            partial(
                read_table, spark, folder, f"{source}_order_details", required=False
            ),
            LINE_COLUMN_MAP,
        )

    return sql_source(read_raw, build_line_feed(SQL)), access_source(
        read_staged, build_line_feed(ACCESS)
    )


def conform_sql_orders(raw: DataFrame) -> DataFrame:
    """Conform raw `sql` order headers, batch or streaming, to the common schema."""
    return conform_orders(Feed(raw, SQL_ORDER_COLUMN_MAP), SQL)


def conform_access_orders(raw: DataFrame) -> DataFrame:
    """Conform raw `access` order headers, batch or streaming, to the common schema."""
    return conform_orders(Feed(stage_orders(raw), ACCESS_ORDER_COLUMN_MAP), ACCESS)
