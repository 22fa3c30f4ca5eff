"""Stage the manually maintained `access` tables: standardise column names, clean ids, parse dates and add match keys.

No rows are dropped and malformed values never raise. Columns are resolved by name and unknown ones are ignored. The
projections are cached because building one takes hundreds of calls into the JVM.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import MissingColumnError
from orderloom.functions.dates import parse_timestamp_lenient
from orderloom.functions.numbers import canonical_id, number_or_zero
from orderloom.functions.text import full_name, match_key, null_if_empty
from orderloom.sources.tables import SCHEMAS

# Address columns of customer and employee records: staged name -> raw name.
ADDRESS_FIELDS = {
    "address": "address",
    "city": "city",
    "region": "state_province",
    "postalcode": "zip_postal_code",
    "country": "country_region",
}


def conform_columns(raw: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    """Raise `MissingColumnError` if a required column is missing, and add missing optional columns as nulls."""
    raw_columns = raw.columns
    for column in required:
        if column not in raw_columns:
            raise MissingColumnError(table, column)
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in SCHEMAS[table].types.items()
        if name not in raw_columns
    }
    return raw.withColumns(missing) if missing else raw


def delivered_flag(shipped_date: Column) -> Column:
    """Return 1 if there is a ship date, else 0. The source's order status is unreliable."""
    return shipped_date.isNotNull().cast("int")


def _passthrough_columns(**columns: str) -> list[Column]:
    return [
        null_if_empty(F.col(raw_name)).alias(staged_name)
        for staged_name, raw_name in columns.items()
    ]


@cache
def _customer_columns() -> list[Column]:
    return [
        canonical_id(F.col("id")).alias("customer_source_id"),
        *_passthrough_columns(companyname="company"),
        full_name(F.col("first_name"), F.col("last_name")).alias("contactname"),
        *_passthrough_columns(
            **ADDRESS_FIELDS, phone="business_phone", fax="fax_number"
        ),
        match_key(F.col("company")).alias("company_norm"),
    ]


@cache
def _employee_columns() -> list[Column]:
    return [
        canonical_id(F.col("id")).alias("employee_source_id"),
        *_passthrough_columns(
            firstname="first_name",
            lastname="last_name",
            title="job_title",
            **ADDRESS_FIELDS,
            notes="notes"
        ),
        match_key(full_name(F.col("first_name"), F.col("last_name"))).alias("emp_norm"),
    ]


@cache
def _order_columns() -> list[Column]:
    return [
        canonical_id(F.col("order_id")).alias("order_source_id"),
        canonical_id(F.col("customer_id")).alias("customer_id_ref"),
        canonical_id(F.col("employee_id")).alias("employee_id_ref"),
        parse_timestamp_lenient(F.col("order_date")).alias("orderdate"),
        parse_timestamp_lenient(F.col("shipped_date")).alias("shippeddate"),
        *_passthrough_columns(shipcountry="ship_country_region"),
        number_or_zero(F.col("shipping_fee")).alias("freight"),
    ]


def stage_customers(raw: DataFrame) -> DataFrame:
    """Stage customer records with a canonical id and a match key based on the company name."""
    return conform_columns(raw, "access_customers", required=["id", "company"]).select(
        _customer_columns()
    )


def stage_employees(raw: DataFrame) -> DataFrame:
    """Stage employee records with a canonical id and a match key based on the full name."""
    return conform_columns(raw, "access_employees", required=["id"]).select(
        _employee_columns()
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Stage order headers with canonical ids, leniently parsed dates, freight and the delivered flag."""
    required = ["order_id", "customer_id", "employee_id", "order_date", "shipped_date"]
    staged = conform_columns(raw, "access_orders", required).select(_order_columns())
    return staged.withColumn("delivered", delivered_flag(F.col("shippeddate")))


STAGING_FUNCTIONS = {
    "customers": stage_customers,
    "employees": stage_employees,
    "orders": stage_orders,
}
