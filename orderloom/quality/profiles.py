"""Data profiling for untyped exports. Value counts are computed first so each distinct string is checked once."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_timestamp_lenient
from orderloom.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    MONEY,
    money_sum,
    parse_number,
)
from orderloom.operators.groups import most_frequent, union_all, value_counts
from orderloom.sources.tables import create_small_dataframe
from orderloom.warehouse.star import LiveStar

# Ordered from narrowest to widest; inference picks the first type that matches all of a column's values.
TYPE_CHECKS = {
    "integer": lambda value: value.rlike(INTEGER_PATTERN),
    "number": lambda value: value.rlike(DECIMAL_PATTERN),
    "timestamp": lambda value: parse_timestamp_lenient(value).isNotNull(),
}


def _value_counts_for_all_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return value counts, adding a zero-count row per column so that empty tables are included."""
    counts = value_counts(tables)
    placeholder_rows = [
        (name, column, None, 0)
        for name, table in tables.items()
        for column in table.columns
    ]
    schema = "table_name string, column_name string, value string, occurrences bigint"
    return counts.unionByName(
        create_small_dataframe(counts.sparkSession, placeholder_rows, schema)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's string columns: missing and distinct counts, maximum length and inferred type."""
    value = F.col("value")
    is_non_empty = value != ""
    inferred_type = F.when(F.count_if(is_non_empty) == 0, "empty")
    for type_name, matches_type in TYPE_CHECKS.items():
        inferred_type = inferred_type.when(
            F.bool_and(F.when(is_non_empty, matches_type(value))), type_name
        )
    return (
        _value_counts_for_all_columns(tables)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.sum(F.when(is_non_empty, 0).otherwise(F.col("occurrences"))).alias(
                "missing"
            ),
            F.count_if(is_non_empty).alias("distinct_values"),
            F.max(F.when(is_non_empty, F.length(value))).alias("max_length"),
            inferred_type.otherwise("text").alias("inferred_type"),
        )
    )


def audit_coercion(
    tables: Mapping[str, DataFrame], date_columns: Sequence[str]
) -> DataFrame:
    """Count, per column, the values that lenient parsing accepts and those it silently coerces to null or zero.

    Columns in `date_columns` are parsed as dates; all others are parsed as numbers.
    """
    value = F.col("value")
    is_date = F.col("column_name").isin(*date_columns)
    is_valid = F.when(is_date, parse_timestamp_lenient(value).isNotNull()).otherwise(
        parse_number(value).isNotNull()
    )
    outcome = (
        F.when(is_valid, "readable")
        .when(value.rlike(r"(?U)\S"), "unreadable")
        .otherwise("missing")
    )
    classified = _value_counts_for_all_columns(tables).withColumn("outcome", outcome)
    return classified.groupBy(
        F.concat_ws(".", "table_name", "column_name").alias("column_name")
    ).agg(
        *(
            F.sum(
                F.when(F.col("outcome") == name, F.col("occurrences")).otherwise(0)
            ).alias(name)
            for name in ("missing", "readable", "unreadable")
        ),
        most_frequent(
            F.when(F.col("outcome") == "unreadable", value), F.col("occurrences")
        ).alias("top_unreadable"),
    )


@cache
def audit_measures(
    date: str | None = None, key: str | None = None, revenue: str | None = None
) -> list[Column]:
    """Build aggregates for row count, max key, year range and revenue. A measure is null if its column is omitted."""
    year = F.year(date) if date else F.lit(None).cast("int")
    return [
        F.count("*").alias("row_count"),
        (F.max(key) if key else F.lit(None)).cast("long").alias("max_key"),
        F.min(year).alias("min_year"),
        F.max(year).alias("max_year"),
        (money_sum(revenue) if revenue else F.lit(None))
        .cast(MONEY)
        .alias("total_revenue"),
    ]


def audit_sources(star: LiveStar) -> DataFrame:
    """Return `row_count` per source and table (0 for an empty or missing feed), plus the year range for orders."""
    undated_tables = {
        "customers": star.customers.candidates,
        "employees": star.employees.candidates,
        "lines": star.lines,
    }
    records = union_all(
        df.select("source", F.lit(name).alias("table_name"))
        for name, df in undated_tables.items()
    )
    orders = star.orders.select(
        "source", F.lit("orders").alias("table_name"), F.year("date").alias("year")
    )
    feed_rows = [
        (source.name, name, True)
        for source in star.sources
        for name in (*undated_tables, "orders")
    ]
    expected_feeds = create_small_dataframe(
        star.spark, feed_rows, "source string, table_name string, expected boolean"
    )
    row_count = F.count_if(F.isnull("expected")).alias("row_count")
    return (
        records.unionByName(orders, allowMissingColumns=True)
        .unionByName(expected_feeds, allowMissingColumns=True)
        .groupBy("source", "table_name")
        .agg(
            row_count, F.min("year").alias("min_year"), F.max("year").alias("max_year")
        )
    )
