"""Declared schemas for the order systems' tables, and readers for their Parquet exports."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.errors import MissingColumnError, MissingTableError
from orderloom.sources import files


@dataclass(frozen=True)
class TableSchema:
    """The data type and CSV export header of each column in a table."""

    types: dict[str, str]
    headers: dict[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


def _schema_from_ddl(ddl: str) -> TableSchema:
    """Build a typed schema from a DDL string, with PascalCase export headers such as CustomerID."""
    types = dict(column.split() for column in ddl.split(", "))
    words = {
        column: ["ID" if word == "id" else word.title() for word in column.split("_")]
        for column in types
    }
    return TableSchema(
        types, {column: "".join(parts) for column, parts in words.items()}
    )


def _schema_from_headers(headers: str) -> TableSchema:
    """An all-text table whose columns are named after their headers: State/Province is state_province."""
    translation_table = str.maketrans(" /", "__", "-")
    headers_by_column = {
        header.lower().translate(translation_table): header
        for header in headers.split(", ")
    }
    return TableSchema(dict.fromkeys(headers_by_column, "string"), headers_by_column)


_CONTACT_SCHEMA = _schema_from_headers(
    "ID, Company, Last Name, First Name, E-mail Address, Job Title, Business Phone, Home Phone, Mobile Phone, "
    "Fax Number, Address, City, State/Province, ZIP/Postal Code, Country/Region, Web Page, Notes, Attachments"
)

# The schema of each table, with columns in export order.
SCHEMAS = {
    "sql_customers": _schema_from_ddl(
        "customer_id string, company_name string, contact_name string, contact_title string, address string, "
        "city string, region string, postal_code string, country string, phone string, fax string"
    ),
    "sql_employees": _schema_from_ddl(
        "employee_id bigint, last_name string, first_name string, title string, country string, "
        "hire_date timestamp_ntz, reports_to bigint"
    ),
    "sql_orders": _schema_from_ddl(
        "order_id bigint, customer_id string, employee_id bigint, order_date timestamp_ntz, "
        "required_date timestamp_ntz, shipped_date timestamp_ntz, ship_via bigint, freight decimal(18,4), "
        "ship_city string, ship_country string"
    ),
    "sql_order_details": _schema_from_ddl(
        "order_id bigint, product_id bigint, unit_price decimal(18,4), quantity int, discount decimal(18,4)"
    ),
    "sql_products": _schema_from_ddl(
        "product_id bigint, product_name string, category string, quantity_per_unit string, "
        "unit_price decimal(18,4), units_in_stock int, discontinued boolean"
    ),
    "sql_order_updates": _schema_from_ddl(
        "update_id bigint, order_id bigint, changed_at timestamp_ntz, exported_at timestamp_ntz, is_deleted boolean, "
        "customer_id string, employee_id bigint, order_date timestamp_ntz, shipped_date timestamp_ntz"
    ),
    "access_customers": _CONTACT_SCHEMA,
    "access_employees": _CONTACT_SCHEMA,
    "access_orders": _schema_from_headers(
        "Order ID, Employee ID, Customer ID, Order Date, Shipped Date, Shipper ID, Ship Name, Ship Address, "
        "Ship City, Ship State/Province, Ship ZIP/Postal Code, Ship Country/Region, Shipping Fee, Taxes, "
        "Payment Type, Paid Date, Notes, Tax Rate, Tax Status, Status ID"
    ),
    "access_order_details": _schema_from_headers(
        "ID, Order ID, Product ID, Quantity, Unit Price, Discount, Status ID, Date Allocated, "
        "Purchase Order ID, Inventory ID"
    ),
    "source_catalog": _schema_from_ddl(
        "source_system string, table_name string, table_type string, held_in string"
    ),
    "match_reviews": _schema_from_ddl(
        "review_id bigint, sql_customer_id string, access_customer_id string, is_same boolean, "
        "reviewed_at timestamp_ntz"
    ),
    "overseas_customers": _schema_from_ddl(
        "customer_id bigint, company_name string, city string, region string, country string"
    ),
}
# Identifier, date and pricing columns. Reading one as null when a file lacks it would produce incorrect results.
REQUIRED_COLUMNS = {
    "sql_customers": "customer_id company_name",
    "sql_employees": "employee_id last_name first_name",
    "sql_orders": "order_id customer_id employee_id order_date shipped_date",
    "sql_order_details": "order_id product_id unit_price quantity",
    "sql_products": "product_id",
    "sql_order_updates": " ".join(SCHEMAS["sql_order_updates"].types),
    "access_customers": "id company",
    "access_employees": "id",
    "access_orders": "order_id employee_id customer_id order_date shipped_date",
    "access_order_details": "order_id quantity unit_price",
    "source_catalog": "source_system table_name table_type",
    "match_reviews": " ".join(SCHEMAS["match_reviews"].types),
    "overseas_customers": "customer_id company_name",
}
# Sentinel values by type, outside the range of real data, that mark a column as missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": "\U0010ffff",
    "bigint": "-9223372036854775001",
    "int": "-2147483001",
    "decimal(18,4)": "-99999999999999.0001",
    "timestamp_ntz": "9999-12-31 23:59:58.000001",
}


def table_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet export, which may be a single file or a folder."""
    return f"{folder}/{table}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: str, required: bool = True
) -> DataFrame:
    """Read a table with its declared schema. Return an empty DataFrame if it is missing and not required.

    Declared columns missing from every file are dropped. Otherwise Spark would fill them with nulls, and jobs that
    need them would return wrong results instead of failing. A column missing from only some files reads as null for
    those files, unless it is in `REQUIRED_COLUMNS`, in which case `MissingColumnError` is raised.
    """
    path = table_path(folder, table)
    schema = SCHEMAS[table]
    if not files.exists(spark, path):
        if required:
            raise MissingTableError(f"Table '{table}' was not found at {path}")
        return create_small_dataframe(spark, [], schema.ddl)
    df = spark.read.schema(schema.ddl).parquet(path)
    input_files = df._jdf.inputFiles()
    missing = (
        set(schema.types) - files.parquet_columns(spark, unquote(input_files[0]))
        if len(input_files)
        else set()
    )
    if len(input_files) > 1:
        if missing:
            missing -= {
                name.lower()
                for name in spark.read.option("mergeSchema", True).parquet(path).columns
            }
        _require_in_every_file(
            spark,
            path,
            table,
            [c for c in REQUIRED_COLUMNS[table].split() if c not in missing],
        )
    return df.drop(*missing) if missing else df


def _require_in_every_file(
    spark: SparkSession, path: str, table: str, columns: Sequence[str]
) -> None:
    """Raise `MissingColumnError` if any non-empty file is missing one of `columns`.

    Spark fills a missing column with its default value, so set each default to a sentinel and filter on it. Predicate
    pushdown then skips complete files using their footer statistics. Booleans have no possible sentinel, so they
    are checked for null instead.
    """
    schema, is_missing = StructType(), F.lit(False)
    for name in columns:
        dtype = SCHEMAS[table].types[name]
        sentinel = (
            f"CAST('{_MISSING_COLUMN_SENTINELS[dtype]}' AS {dtype})"
            if dtype in _MISSING_COLUMN_SENTINELS
            else None
        )
        schema.add(
            name,
            StructType.fromDDL(dtype),
            metadata={"EXISTS_DEFAULT": sentinel} if sentinel else None,
        )
        is_missing |= F.col(name) == F.expr(sentinel) if sentinel else F.isnull(name)
    candidates_df = (
        spark.read.schema(schema)
        .parquet(path)
        .where(is_missing)
        .select("_metadata.file_path")
        .distinct()
    )
    for (file_path,) in candidates_df.collect():
        if missing := set(columns) - files.parquet_columns(spark, unquote(file_path)):
            raise MissingColumnError(table, min(missing))


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several required tables."""
    return [read_table(spark, folder, table) for table in tables]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
