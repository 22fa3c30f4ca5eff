"""Read an order system's tables directly from its database over JDBC."""

import logging
import string
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import takewhile
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from orderloom.errors import TABLE_FAILURES
from orderloom.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Range boundaries use only these characters, so they need no escaping in any SQL dialect.
BOUNDARY_CHARACTERS = sorted(" #-./:_" + string.digits + string.ascii_letters)
# Number of histogram buckets per query when counting the rows in a key range.
SLOTS = 128
# Buckets are split recursively until each holds at most this fraction of the target rows per partition.
SLOT_SHARE = 0.25


class RangeStats(NamedTuple):
    """The minimum value, maximum value and row count of a key range."""

    low: int | str | None
    high: int | str | None
    rows: int


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    `properties` holds the user, password and any other JDBC options. `catalog_query`, if set, must return the name and
    type of every object, and replaces the JDBC metadata lookup. `quotes` holds the identifier quote characters, such
    as "[]". `max_connections` limits the database load from a single scan.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    catalog_query: str | None = None
    quotes: str = '""'
    max_connections: int = 8

    def quoted(self, name: str) -> str:
        """Quote and escape a table or column name as a SQL identifier."""
        open_quote, close_quote = self.quotes
        return open_quote + name.replace(close_quote, close_quote * 2) + close_quote

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return the `table_name` of each user table in the connection's schema, using JDBC metadata.

        If `catalog_query` is set, return the `table_name` and `table_type` of every object instead.
        """
        if self.catalog_query:
            return self._read(spark, f"({self.catalog_query}) listed").toDF(
                "table_name", "table_type"
            )
        jvm_sql = spark._jvm.org.apache.spark.sql
        table_names = []
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        with closing(
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        ) as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            while result_set.next():
                if result_set.getString("TABLE_TYPE") in ("TABLE", "BASE TABLE"):
                    table_names.append([result_set.getString("TABLE_NAME")])
        return create_small_dataframe(spark, table_names, "table_name string")

    def scan(
        self, spark: SparkSession, table: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first integer column, or else its first string column.

        Boundaries are based on row counts queried from the database, and a skewed integer key is split further on
        the next integer column. The outer ranges are unbounded and one includes nulls, so each row is read once.
        For custom partitioning, pass `predicates` such that each row matches exactly one.
        """
        relation = self.quoted(table)
        partition_options = (
            {"predicates": list(predicates)}
            if predicates
            else self._division(spark, relation)
        )
        return self._read(spark, relation, **partition_options)

    def _division(self, spark: SparkSession, relation: str) -> dict:
        fields = self._read(spark, relation).schema.fields
        integer_columns, string_columns = (
            [self.quoted(f.name) for f in fields if isinstance(f.dataType, dtype)]
            for dtype in (IntegralType, StringType)
        )
        if not integer_columns + string_columns or self.max_connections < 2:
            return {}
        column = (integer_columns + string_columns)[0]
        try:
            stats = self._span(spark, relation, column, [])
        except TABLE_FAILURES:
            log.warning(
                "%s is read over one connection, because the database cannot order %s",
                relation,
                column,
            )
            return {}
        if not stats.rows:
            return {}
        rows_per_partition = stats.rows / self.max_connections
        boundaries = {}
        cumulative_rows = 0
        if integer_columns:
            buckets = self._integer_slots(
                spark,
                relation,
                integer_columns,
                [],
                stats,
                rows_per_partition * SLOT_SHARE,
            )
        else:
            buckets = self._text_slots(
                spark, relation, column, [], stats, rows_per_partition * SLOT_SHARE
            )
        for predicate, row_count in buckets:
            boundaries.setdefault(cumulative_rows // rows_per_partition, predicate)
            cumulative_rows += row_count
        boundaries = list(boundaries.values())[1 : self.max_connections]
        return (
            {"predicates": _range_predicates(column, boundaries)} if boundaries else {}
        )

    def _span(
        self, spark: SparkSession, relation: str, column: str, filters: list[str]
    ) -> RangeStats:
        """Query the minimum, maximum and count of a column's non-null values in the rows matching `filters`."""
        query = f"(SELECT {_range_stats_sql(column)} {_non_null_rows_sql(relation, column, filters)}) spans"
        return RangeStats(*self._read(spark, query).collect()[0])

    def _slot_spans(
        self,
        spark: SparkSession,
        relation: str,
        column: str,
        filters: list[str],
        bucket_expr: str,
    ) -> dict[int, RangeStats]:
        """Query range statistics grouped by the SQL expression `bucket_expr` and return them in bucket order."""
        subquery = f"(SELECT {column}, {bucket_expr} AS key_slot {_non_null_rows_sql(relation, column, filters)}) slotted"
        stats_df = self._read(
            spark,
            f"(SELECT key_slot, {_range_stats_sql(column)} FROM {subquery} GROUP BY key_slot) spans",
        )
        return {
            int(bucket_id): RangeStats(*stats)
            for bucket_id, *stats in sorted(stats_df.collect())
        }

    def _integer_slots(
        self,
        spark: SparkSession,
        relation: str,
        columns: list[str],
        filters: list[str],
        stats: RangeStats,
        max_rows: float,
    ) -> Iterator[tuple[str, int]]:
        """Split a range into buckets of up to `max_rows`, yielding (predicate for preceding rows, bucket row count)."""
        (column, *other_columns), (low, high, row_count) = columns, stats
        range_filters = [*filters, f"{column} BETWEEN {low} AND {high}"]
        if row_count > max_rows and low < high:
            bucket_expr = f"FLOOR({column} / {(high - low) // SLOTS + 1})"
            for bucket_stats in self._slot_spans(
                spark, relation, column, range_filters, bucket_expr
            ).values():
                yield from self._integer_slots(
                    spark, relation, columns, filters, bucket_stats, max_rows
                )
        elif row_count > max(max_rows, 1) and other_columns:
            next_stats = self._span(spark, relation, other_columns[0], range_filters)
            for predicate, size in self._integer_slots(
                spark, relation, other_columns, range_filters, next_stats, max_rows
            ):
                yield f"({column} < {low} OR {column} = {low} AND {other_columns[0]} IS NOT NULL AND {predicate})", size
        elif row_count:
            yield f"({column} < {low})", row_count

    def _text_slots(
        self,
        spark: SparkSession,
        relation: str,
        column: str,
        filters: list[str],
        stats: RangeStats,
        max_rows: float,
        lower_bound="",
    ) -> Iterator[tuple[str, int]]:
        """Like `_integer_slots`, but split strings from `lower_bound` onward at their first differing character."""
        bounds = [
            lower_bound,
            *(
                _string_boundaries(stats.low, stats.high)
                if stats.rows > max_rows
                else []
            ),
        ]
        predicates = [f"({column} < '{bound}')" for bound in bounds]
        buckets = {}
        if cases := [
            f"WHEN {predicate} THEN {bucket_id}"
            for bucket_id, predicate in enumerate(predicates[1:])
        ]:
            buckets = self._slot_spans(
                spark,
                relation,
                column,
                filters,
                f"CASE {' '.join(cases)} ELSE {len(cases)} END",
            )
        # Under the database's collation, the boundaries may leave all rows in one bucket.
        if not buckets or any(
            bucket_stats.rows >= stats.rows for bucket_stats in buckets.values()
        ):
            yield predicates[0], stats.rows
            return
        for bucket_id, bucket_stats in buckets.items():
            range_filters = [
                *filters,
                f"NOT {predicates[bucket_id]}",
                *predicates[bucket_id + 1 : bucket_id + 2],
            ]
            yield from self._text_slots(
                spark,
                relation,
                column,
                range_filters,
                bucket_stats,
                max_rows,
                bounds[bucket_id],
            )

    def _read(
        self, spark: SparkSession, relation: str, **partition_options
    ) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url, relation, properties=properties, **partition_options
        )


def _range_stats_sql(column: str) -> str:
    return f"MIN({column}) AS lo, MAX({column}) AS hi, COUNT(*) AS n"


def _non_null_rows_sql(relation: str, column: str, filters: Sequence[str]) -> str:
    return f"FROM {relation} WHERE {' AND '.join([f'{column} IS NOT NULL', *filters])}"


def _string_boundaries(low: str, high: str) -> list[str]:
    """Return the strings in (`low`, `high`] that extend the common prefix of the two by one character."""
    prefix = "".join(
        takewhile(
            lambda character: character in BOUNDARY_CHARACTERS,
            commonprefix([low, high]),
        )
    )
    return [
        prefix + character
        for character in BOUNDARY_CHARACTERS
        if low < prefix + character <= high
    ]


def _range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build partition predicates. Each excludes all earlier ones, so a row matches exactly one under any collation."""
    ranges = [
        " AND NOT ".join([predicate, *boundaries[:index]])
        for index, predicate in enumerate(boundaries)
    ]
    return [*ranges, f"{column} IS NULL OR NOT ({' OR '.join(boundaries)})"]
