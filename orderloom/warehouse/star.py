"""The star schema that reports query, either computed from the sources or read from a stored warehouse.

A report requests the columns it needs, and only the work required for those is planned: monthly KPIs skip
survivorship, order counts read no order lines, and rows are numbered only when a surrogate key is requested.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_number, month_period
from orderloom.functions.numbers import money_sum
from orderloom.operators.groups import union_all
from orderloom.operators.joins import HotKeys, Lookup, look_up
from orderloom.operators.ordering import (
    estimate_range_bounds,
    leading_digits,
    number_rows,
    top_rows,
)
from orderloom.session import Result, run_all, run_concurrently
from orderloom.sources.layers import Layer
from orderloom.sources.scratch import materialize, materialize_measured
from orderloom.warehouse.conform import (
    ORDER_COLUMNS,
    Source,
    conform_lines,
    conform_orders,
)
from orderloom.warehouse.dimensions import (
    CUSTOMERS,
    EMPLOYEES,
    DimensionBuilder,
    KeyMode,
)
from orderloom.warehouse.facts import (
    FACT_COLUMNS,
    REJECT_COLUMNS,
    reject_reason,
    resolve_orders,
    aggregate_order_lines,
)
from orderloom.warehouse.systems import read_sources


def status_label(delivered: Column) -> Column:
    """Return the delivery status label shown on dashboards."""
    return F.when(delivered == 1, "Delivered").otherwise("Not Delivered")


# Columns derived from a single fact column.
DERIVED_COLUMNS = {
    "year": ("date", F.year),
    "month": ("date", month_number),
    "period": ("date", month_period),
    "day": ("date", lambda date: date.cast("date")),
    "shipped_day": ("shipped", lambda shipped: shipped.cast("date")),
    "status": ("delivered", status_label),
}

# The aggregate function that rolls each KPI measure up to a coarser grain.
MEASURE_SUMS = {
    "total_orders": F.sum,
    "delivered": F.sum,
    "total_revenue": money_sum,
    "not_delivered": F.sum,
}

_ORDERING_COLUMNS = {"orderid", "date", "shipped"}
# The numeric sort prefix encodes this many digits of an order id that is shorter than `_LONG_ID`.
_LEAD_DIGITS = 13
_LONG_ID = 99


@cache
def added_up() -> list[Column]:
    """Return the aggregate expressions that roll up rows of `Star.totals`."""
    return [
        agg_func(measure).alias(measure) for measure, agg_func in MEASURE_SUMS.items()
    ]


@cache
def _measures(*required: str) -> list[Column]:
    """Return the KPI aggregates for a group of facts. Facts with a null `required` column do not count as orders."""
    order_count = F.call_function("count", F.lit(1), *required)
    delivered = F.zeroifnull(F.sum("delivered"))
    totals = (order_count, delivered, money_sum("revenue"), order_count - delivered)
    return [
        total.alias(measure)
        for measure, total in zip(MEASURE_SUMS, totals, strict=True)
    ]


def _stored_columns(columns: Sequence[str]) -> set[str]:
    return {
        DERIVED_COLUMNS[name][0] if name in DERIVED_COLUMNS else name
        for name in columns
    }


class FactAggregator(ABC):
    """Interface for aggregating facts, which is all that most reports need."""

    @abstractmethod
    def totals(self, *by: str) -> DataFrame:
        """Return the KPI measures grouped by the `by` columns, excluding facts with a null in any of them."""

    def order_counts(self, *by: str) -> DataFrame:
        """Like `totals`, but with `total_orders` as the only measure."""
        return self.totals(*by).select(*by, "total_orders")


@dataclass(frozen=True, eq=False)
class Subtotals(FactAggregator):
    """KPI measures pre-aggregated at a few grains, for several reports to roll up.

    `loaded` holds the number of `orders`, and their `first_year` and `last_year` if a grain includes the year.
    """

    grains: Sequence[DataFrame]
    loaded: dict

    def totals(self, *by: str) -> DataFrame:
        grain = next(df for df in self.grains if set(by) <= set(df.columns))
        return (
            grain.dropna(subset=list(by)).groupBy(*by).agg(*added_up())
            if by
            else grain.agg(*added_up()).fillna(0)
        )


class Star(FactAggregator):
    """A star schema of order facts with customer and employee dimensions."""

    @abstractmethod
    def _join(self, columns: set[str]) -> DataFrame:
        """Return one row per fact with at least the given fact columns and dimension labels."""

    def facts(self, *columns: str) -> DataFrame:
        """Return one row per fact with the requested fact columns, dimension labels and `DERIVED_COLUMNS`."""
        derived = {
            name: derive(F.col(base)).alias(name)
            for name, (base, derive) in DERIVED_COLUMNS.items()
            if name in columns
        }
        return self._join(_stored_columns(columns)).select(
            *(derived.get(name, name) for name in columns)
        )

    def fact_table(self) -> DataFrame:
        """Return the fact table in its warehouse schema."""
        return self.facts("fact_key", *FACT_COLUMNS)

    def totals(self, *by: str) -> DataFrame:
        # Drop groups with a null key by their zero count. Filtering on the columns would parse every date twice.
        aggregated = (
            self.facts(*by, "delivered", "revenue").groupBy(*by).agg(*_measures(*by))
        )
        return aggregated.filter("total_orders > 0") if by else aggregated

    def order_counts(self, *by: str) -> DataFrame:
        """Count orders per group without reading order lines."""
        return (
            self.facts(*by)
            .dropna()
            .groupBy(*by)
            .agg(F.count("*").alias("total_orders"))
        )

    def first_facts(self, limit: int, *columns: str) -> DataFrame:
        """Return the given columns of the `limit` facts with the smallest keys. `columns` must include `fact_key`."""
        return self.facts(*columns).orderBy("fact_key").limit(limit)

    def flattened(self, *columns: str) -> "Star":
        """Materialize the given fact columns and labels as a denormalised table that several reports can reuse."""
        return StoredStar(materialize(self.facts(*columns), "facts"))


class LiveStar(Star):
    """A star schema computed on demand from the current tables of any number of sources."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[Source],
        key_mode: KeyMode = KeyMode.SOURCE,
    ):
        if (
            not len(sources)
            == len({source.name for source in sources})
            == len({source.rank for source in sources})
        ):
            raise ValueError("Every source needs its own name and its own rank")
        self.spark = spark
        self.sources = sources
        self.key_mode = KeyMode(key_mode)
        self.customers = DimensionBuilder(CUSTOMERS, sources)
        self.employees = DimensionBuilder(EMPLOYEES, sources)
        self._hot_order_keys: HotKeys = {}

    @classmethod
    def from_exports(
        cls, spark: SparkSession, folder: str, key_mode: KeyMode = KeyMode.SOURCE
    ) -> "LiveStar":
        """Build the star for both order systems from a folder of their Parquet exports."""
        return cls(spark, read_sources(spark, folder), key_mode)

    @cached_property
    def orders(self) -> DataFrame:
        """Conformed order headers from all sources, without deduplication or filtering."""
        return union_all(
            conform_orders(source.orders, source.name) for source in self.sources
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Conformed order lines from all sources."""
        return union_all(
            conform_lines(source.lines, source.name) for source in self.sources
        )

    @cached_property
    def order_revenue(self) -> DataFrame:
        """Order lines aggregated by source and order."""
        return aggregate_order_lines(self.lines)

    def lines_around(self, min_id: int | None, max_id: int | None) -> DataFrame:
        """Return a superset of the `lines` in an order id range, allowing files outside the range to be skipped."""
        feeds = {
            source.name: source.lines.around("orderid", min_id, max_id)
            for source in self.sources
        }
        return union_all(conform_lines(feed, name) for name, feed in feeds.items())

    def dimension_tables(self) -> dict[str, DataFrame]:
        """Return the customer and employee dimensions, keyed by table name."""
        return dict(
            self._for_both_dimensions(
                lambda builder: (builder.dimension.table, builder.table)
            )
        )

    def member_lookups(self, columns: set[str], how: str = "inner") -> list[Lookup]:
        """Return the lookups that add the dimension labels in `columns` to conformed orders."""
        return self._for_both_dimensions(
            lambda builder: builder.lookup(
                builder.dimension.labels_among(columns), self.key_mode, how
            )
        )

    def stored_lookups(self, columns: set[str], how: str) -> list[Lookup]:
        """Like `member_lookups`, but materialized once for reuse across the batches of a load."""

        def materialize_lookup(lookup: Lookup) -> Lookup:
            return replace(lookup, table=materialize(lookup.table, "lookup"))

        return run_concurrently(
            self.spark, materialize_lookup, self.member_lookups(columns, how)
        )

    @cached_property
    def key_lookups(self) -> list[Lookup]:
        """Materialized lookups that add both surrogate keys to orders. Keys are null for unmatched ids."""
        return self.stored_lookups({CUSTOMERS.key, EMPLOYEES.key}, "left")

    def first_facts(self, limit: int, *columns: str) -> DataFrame:
        """Select the first `limit` facts in key assignment order, so that only those rows need numbering."""
        facts, sort_keys = self._in_fact_order(
            self._resolve(_stored_columns(columns) | _ORDERING_COLUMNS, "inner")
        )
        top_facts = top_rows(facts, limit, sort_keys).withColumn(
            "fact_key", F.col("position").cast("long")
        )
        return StoredStar(top_facts).facts(*columns)

    def numbered(self, facts: DataFrame, offset: int = 0) -> DataFrame:
        """Assign sequential `fact_key` values starting at `offset + 1`."""
        sortable, sort_keys = self._in_fact_order(facts)
        return number_rows(sortable, "fact_key", sort_keys, offset, facts.columns)

    def fact_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        """Compute `fact_table` and `rejects` in one pass. Rejects sort last, so they leave no gaps in the fact keys."""
        reason = reject_reason(CUSTOMERS.key, EMPLOYEES.key)
        orders = self._resolve(set(FACT_COLUMNS), "left").withColumn(
            "rejected", reason.isNotNull()
        )
        sortable, sort_keys = self._in_fact_order(
            orders.withColumn("_lead", self._sort_lead(F.col("rejected")))
        )
        bounds = self._lead_bounds()
        orders = number_rows(
            sortable,
            "fact_key",
            ["_lead", *sort_keys],
            columns=orders.columns,
            bounds=bounds,
        )
        orders = orders.withColumn("reason", reason)
        rejects = orders.filter("rejected").select(*REJECT_COLUMNS)
        return orders.filter("NOT rejected").select("fact_key", *FACT_COLUMNS), rejects

    def judged_orders(self, *columns: str) -> DataFrame:
        """Return the given columns of every order header with its reject `reason`, which is null for valid orders."""
        match_keys = (CUSTOMERS.match, EMPLOYEES.match)
        return self._resolve({*columns, *match_keys}, "left").select(
            *columns, reject_reason(*match_keys).alias("reason")
        )

    def rejects(self) -> DataFrame:
        """Return the orders rejected for an unknown customer or employee, with their revenue."""
        rejected = materialize(
            self.judged_orders(*ORDER_COLUMNS).dropna(subset="reason"), "rejected"
        )
        return resolve_orders(rejected, self.order_revenue).select(*REJECT_COLUMNS)

    def _for_both_dimensions(
        self, func: Callable[[DimensionBuilder], Result]
    ) -> list[Result]:
        return run_concurrently(self.spark, func, [self.employees, self.customers])

    def _resolve(self, columns: set[str], how: str) -> DataFrame:
        needs_revenue = "revenue" in columns
        lookups, orders, revenue = run_all(
            self.spark,
            lambda: self.member_lookups(columns, how),
            lambda: self.orders,
            lambda: self.order_revenue if needs_revenue else None,
        )
        required_columns = {
            "source",
            "c_ref",
            "e_ref",
            *columns,
            *(["orderid"] if needs_revenue else []),
        }
        orders = orders.select(
            *(column for column in ORDER_COLUMNS if column in required_columns)
        )
        if needs_revenue:
            return resolve_orders(
                orders, revenue, *lookups, hot_keys=self._hot_order_keys
            )
        return look_up(orders, *lookups, hot_keys=self._hot_order_keys)

    def _join(self, columns: set[str]) -> DataFrame:
        if "fact_key" not in columns:
            return self._resolve(columns, "inner")
        return self.numbered(self._resolve(columns | _ORDERING_COLUMNS, "inner"))

    def _in_fact_order(self, facts: DataFrame) -> tuple[DataFrame, list]:
        """Prepare facts and sort keys to order by source, then order id (shortest first, so numbers sort by value)."""
        rank = F.coalesce(
            *(
                F.when(F.col("source") == source.name, source.rank)
                for source in self.sources
            )
        )
        # As columns these are computed once per row; as sort expressions, once per comparison.
        leading_keys = {"_rank": rank, "_id_length": F.length("orderid")}
        sort_keys = [
            *leading_keys,
            "orderid",
            F.asc_nulls_last("date"),
            F.asc_nulls_last("shipped"),
            "c_ref",
            "e_ref",
        ]
        return facts.withColumns(leading_keys), sort_keys

    def _sort_lead(self, sort_last: Column) -> Column:
        """Build a numeric sort prefix that is non-decreasing in fact order and puts `sort_last` rows at the end.

        Spark's sort keeps only the first key inline, and has to fetch both rows whenever that key ties.
        """
        source_names = [
            source.name
            for source in sorted(self.sources, key=lambda source: source.rank)
        ]
        group = sort_last.cast("long") * len(source_names) + F.array_position(
            F.lit(source_names), F.col("source")
        )
        id_length = F.least(F.length("orderid"), F.lit(_LONG_ID))
        digits = F.when(
            id_length < _LONG_ID, leading_digits(F.col("orderid"), _LEAD_DIGITS)
        ).otherwise(0)
        return (group * (_LONG_ID + 1) + id_length) * 10**_LEAD_DIGITS + digits

    def _lead_bounds(self) -> list[int]:
        """Estimate `_sort_lead` range bounds from headers only, repeated at an offset as any row may sort last."""
        bounds = estimate_range_bounds(self.orders, self._sort_lead(F.lit(False)))
        sort_last_offset = len(self.sources) * (_LONG_ID + 1) * 10**_LEAD_DIGITS
        return [*bounds, *(bound + sort_last_offset for bound in bounds)]


@dataclass(frozen=True, eq=False)
class StoredStar(Star):
    """A star over precomputed tables. `keep_dangling` retains facts with no matching member, with null labels."""

    fact: DataFrame
    customers: DataFrame | None = None
    employees: DataFrame | None = None
    keep_dangling: bool = True

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, keep_dangling: bool = True
    ) -> "StoredStar":
        """Read a stored warehouse. Fails if a table is missing or its last refresh did not finish."""
        tables = run_concurrently(
            spark,
            Layer(spark, folder).read,
            ["fact_orders", CUSTOMERS.table, EMPLOYEES.table],
        )
        return cls(*tables, keep_dangling)

    def totals(self, *by: str) -> DataFrame:
        """Like `Star.totals`, but pre-aggregate facts per member before the join when only one dimension is needed."""
        lookups = self._lookups(set(by))
        if len(lookups) != 1 or not set(by) <= {
            *lookups[0].table.columns,
            *DERIVED_COLUMNS,
        }:
            return super().totals(*by)
        (lookup,) = lookups
        member_totals = StoredStar(self.fact).totals(
            *lookup.on, *(column for column in by if column in DERIVED_COLUMNS)
        )
        labelled = member_totals.join(lookup.table, list(lookup.on), lookup.how)
        return labelled.dropna(subset=list(by)).groupBy(*by).agg(*added_up())

    def subtotals(self, *grains: Sequence[str]) -> Subtotals:
        """Aggregate the facts at each grain in one pass. Dimension labels are joined only after aggregation."""
        lookups = [self._lookups(set(grain)) for grain in grains]
        fact_columns = [
            [
                column
                for column in grain
                if column in (*DERIVED_COLUMNS, *self.fact.columns)
            ]
            for grain in grains
        ]
        groups = [
            [*(lookup.on[0] for lookup in joins), *columns]
            for joins, columns in zip(lookups, fact_columns, strict=True)
        ]
        columns = list(dict.fromkeys(column for group in groups for column in group))
        facts = StoredStar(self.fact).facts(*columns, "delivered", "revenue")

        def join_labels(totals: DataFrame, grain_index: int) -> DataFrame:
            for lookup in lookups[grain_index]:
                totals = totals.join(lookup.table, list(lookup.on), lookup.how)
            return totals.select(*grains[grain_index], *MEASURE_SUMS)

        year = "year" if "year" in columns else "CAST(NULL AS INT)"
        order_count = F.expr(f"zeroifnull(sum(total_orders)) DIV {len(grains)}")
        metric_exprs = {
            "orders": order_count,
            "first_year": F.expr(f"min({year})"),
            "last_year": F.expr(f"max({year})"),
        }
        if len(grains) == 1:
            totals = join_labels(facts.groupBy(*columns).agg(*_measures()), 0)
            totals, metrics = materialize_measured(totals, "subtotals", **metric_exprs)
            return Subtotals([totals], metrics)
        totals = facts.groupingSets(groups, *columns).agg(
            F.grouping_id().alias("rolled_up"), *_measures()
        )
        totals, metrics = materialize_measured(totals, "subtotals", **metric_exprs)
        grouping_ids = [
            sum(
                1 << bit
                for bit, column in enumerate(reversed(columns))
                if column not in group
            )
            for group in groups
        ]
        grain_totals = [
            join_labels(totals.filter(f"rolled_up = {mask}"), i)
            for i, mask in enumerate(grouping_ids)
        ]
        return Subtotals(grain_totals, metrics)

    def _lookups(self, columns: set[str]) -> list[Lookup]:
        lookups = []
        for dimension, members in (
            (EMPLOYEES, self.employees),
            (CUSTOMERS, self.customers),
        ):
            labels = dimension.labels_among(columns - set(self.fact.columns))
            if labels or not self.keep_dangling:
                table = members.select(dimension.key, *dimension.label_columns(labels))
                lookups.append(
                    Lookup(
                        table,
                        [dimension.key],
                        "left" if self.keep_dangling else "inner",
                    )
                )
        return lookups

    def _join(self, columns: set[str]) -> DataFrame:
        lookups = self._lookups(columns)
        required_columns = columns.union(*(lookup.on for lookup in lookups))
        return look_up(
            self.fact.select(
                *(column for column in self.fact.columns if column in required_columns)
            ),
            *lookups,
        )
