"""Source system definitions, and functions that conform their tables to the common schemas.

To add a system, define a `Source` with its name, its rank and a mapping from roles (canonical column names) to its
own columns.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import MissingColumnError
from orderloom.functions.dates import parse_timestamp_strict
from orderloom.functions.numbers import canonical_id, id_as_text, number_or_zero
from orderloom.functions.text import null_if_empty
from orderloom.sources.csv_files import header_column
from orderloom.sources.scratch import materialize
from orderloom.warehouse.staging import delivered_flag

ORDER_COLUMNS = ("orderid", "date", "shipped", "delivered", "source", "c_ref", "e_ref")


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table, with a mapping from each role to a source column name or expression.

    `rows` may be a callable that loads the table lazily, so that a job reads only the tables it needs.
    A build scans customers, employees and orders several times; set `read_once` if scans are expensive or not
    repeatable, as with CSV files or a live database.
    """

    rows: DataFrame | Callable[[], DataFrame]
    roles: Mapping[str, Column | str]
    read_once: bool = False

    def project(
        self, table_name: str, required: tuple[str, ...], optional: tuple[str, ...] = ()
    ) -> DataFrame:
        """Select one column per role. An optional role is null if it is unmapped or its column is missing."""
        df = self._opened()
        source_columns = df.columns

        def resolve_column(role: str) -> Column:
            mapped_column = self.roles.get(role)
            if isinstance(mapped_column, Column):
                return mapped_column.alias(role)
            if mapped_column not in source_columns and role in required:
                raise MissingColumnError(table_name, mapped_column or role)
            return _alias_or_null(
                mapped_column if mapped_column in source_columns else None, role
            )

        projected = df.select(*map(resolve_column, required + optional))
        return (
            materialize(projected, "feed", plain=True) if self.read_once else projected
        )

    def around(
        self, role: str, lower_bound: int | None, upper_bound: int | None
    ) -> "Feed":
        """Return a feed with a range filter pushed down if `role` maps to an integer column, otherwise unfiltered."""
        df, column = self._opened(), self.roles.get(role)
        is_integer = isinstance(column, str) and dict(df.dtypes).get(
            column, ""
        ).endswith("int")
        return replace(
            self,
            rows=(
                df.filter(header_column(column).between(lower_bound, upper_bound))
                if is_integer
                else df
            ),
        )

    def _opened(self) -> DataFrame:
        return self.rows if isinstance(self.rows, DataFrame) else self.rows()


@dataclass(frozen=True, eq=False)
class Source:
    """A source order system. When a name appears in several systems, the record with the lowest `rank` survives.

    The roles of each feed, with the optional ones in brackets:

    * customers: customerid, companyname, [country, city, region]
    * employees: employeeid, name, [title, country]
    * orders: orderid, c_ref, e_ref, date, and shipped or delivered
    * lines: orderid, unit_price, quantity
    """

    name: str
    rank: int
    customers: Feed
    employees: Feed
    orders: Feed
    lines: Feed


def conform_members(
    source: Source, feed_name: str, id_column: str, attributes: tuple[str, ...]
) -> DataFrame:
    """Conform customers or employees to a string id (empty if missing), attributes (name first), source and rank."""
    records = getattr(source, feed_name).project(
        f"{source.name} {feed_name}", (id_column, attributes[0]), attributes[1:]
    )
    return records.select(
        _member_columns(source.name, source.rank, id_column, attributes)
    )


def conform_orders(feed: Feed, source: str) -> DataFrame:
    """Conform order headers to `ORDER_COLUMNS`. Missing ids become empty strings; unparseable dates fail the job."""
    has_delivered_flag = "delivered" in feed.roles
    required = (
        "orderid",
        "c_ref",
        "e_ref",
        "date",
        "delivered" if has_delivered_flag else "shipped",
    )
    orders = feed.project(
        f"{source} orders", required, ("shipped",) if has_delivered_flag else ()
    )
    return orders.select(_order_columns(source, tuple(orders.dtypes)))


def conform_lines(feed: Feed, source: str) -> DataFrame:
    """Conform order lines, with a canonical `orderid` and a gross `amount`. Discounts are ignored."""
    lines = feed.project(f"{source} order lines", ("orderid", "unit_price", "quantity"))
    return lines.select(_line_columns(source, tuple(lines.dtypes))).selectExpr(
        "*", "unit_price * quantity AS amount"
    )


# The projections below are cached, because building one takes hundreds of calls into the JVM.


@cache
def _alias_or_null(column: str | None, role: str) -> Column:
    return (
        F.lit(None).cast("string") if column is None else header_column(column)
    ).alias(role)


@cache
def _member_columns(
    source: str, rank: int, id_column: str, attributes: tuple[str, ...]
) -> list[Column]:
    return [
        id_as_text(F.col(id_column)).alias(id_column),
        *(
            null_if_empty(F.col(attribute).cast("string")).alias(attribute)
            for attribute in attributes
        ),
        F.lit(source).alias("source"),
        F.lit(rank).alias("rank"),
    ]


@cache
def _order_columns(source: str, dtypes: tuple[tuple[str, str], ...]) -> list[Column]:
    types = dict(dtypes)

    def as_timestamp(role: str) -> Column:
        is_timestamp = types[role] == "timestamp_ntz"
        return (
            F.col(role)
            if is_timestamp
            else parse_timestamp_strict(F.col(role), f"{source} orders.{role}").alias(
                role
            )
        )

    has_delivered_flag = "delivered" in types
    delivered = (
        F.zeroifnull(F.col("delivered").cast("int"))
        if has_delivered_flag
        else delivered_flag(F.col("shipped"))
    )
    return [
        id_as_text(F.col("orderid")).alias("orderid"),
        as_timestamp("date"),
        as_timestamp("shipped"),
        delivered.alias("delivered"),
        F.lit(source).alias("source"),
        id_as_text(F.col("c_ref")).alias("c_ref"),
        id_as_text(F.col("e_ref")).alias("e_ref"),
    ]


@cache
def _line_columns(source: str, dtypes: tuple[tuple[str, str], ...]) -> list[Column]:
    types = dict(dtypes)
    orderid = F.col("orderid").cast("string")
    return [
        F.lit(source).alias("source"),
        (
            id_as_text(orderid)
            if types["orderid"].endswith("int")
            else canonical_id(orderid)
        ).alias("orderid"),
        *(
            number_or_zero(F.col(role), types[role] == "string").alias(role)
            for role in ("unit_price", "quantity")
        ),
    ]
