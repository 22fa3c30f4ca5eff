"""Queries that profile the cleaning functions' output for each distinct raw value in a folder of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_timestamp_lenient
from orderloom.functions.numbers import canonical_id
from orderloom.functions.text import match_key
from orderloom.operators.groups import value_counts
from orderloom.sources.tables import read_table
from orderloom.warehouse.star import LiveStar

LOOSE_ID_COLUMNS = {
    "access_customers": ["id"],
    "access_employees": ["id"],
    "access_orders": ["order_id", "customer_id", "employee_id"],
    "access_order_details": ["order_id"],
}


def name_match_keys(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return each distinct company and employee name with its match key and record count."""
    star = LiveStar.from_exports(spark, exports_dir)
    names_df = star.employees.candidates.select("name").union(
        star.customers.candidates.select("companyname")
    )
    counts_df = names_df.dropna().groupBy("name").agg(F.count("*").alias("occurrences"))
    return counts_df.select(
        "name", match_key(F.col("name")).alias("match_key"), "occurrences"
    )


def canonical_ids(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return each distinct raw value per `access` id column with its canonical id and row count."""
    counts_df = value_counts(
        {
            table: read_table(spark, exports_dir, table).select(*columns)
            for table, columns in LOOSE_ID_COLUMNS.items()
        }
    )
    return counts_df.select(
        F.concat_ws(".", "table_name", "column_name").alias("id_column"),
        F.col("value").alias("raw_id"),
        canonical_id(F.col("value")).alias("canonical_id"),
        "occurrences",
    )


def lenient_dates(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return each distinct date string in the `access` orders with its parsed timestamp and occurrence count."""
    raw_text = F.explode(F.array("order_date", "shipped_date", "paid_date")).alias(
        "raw_text"
    )
    raw_dates_df = read_table(spark, exports_dir, "access_orders").select(raw_text)
    counts_df = raw_dates_df.groupBy("raw_text").agg(F.count("*").alias("occurrences"))
    return counts_df.select(
        "raw_text",
        parse_timestamp_lenient(F.col("raw_text")).alias("parsed"),
        "occurrences",
    )
