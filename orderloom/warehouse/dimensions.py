"""Customer and employee dimensions, deduplicated across sources to one member per normalised name."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.text import match_key, null_if_empty, title_case
from orderloom.operators.groups import nulls_last, union_all
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.ordering import number_rows
from orderloom.warehouse.conform import Source, conform_members


class KeyMode(Enum):
    """How an order's customer and employee ids are resolved to dimension members."""

    SOURCE = "source"
    """Join on source and id, including the ids of merged duplicates."""

    LEGACY = "legacy"
    """Join on id alone, against surviving records. This misattributes orders and exists to reproduce legacy results."""


@dataclass(frozen=True, eq=False)
class Dimension:
    """The column configuration of a dimension.

    The first of the `attributes` is the member's name. `labels` maps each column exposed to facts to its underlying
    dimension column, and `formats` maps labels to optional display formatters.
    """

    feed: str
    key: str
    source_id: str
    attributes: tuple[str, ...]
    match: str
    order_column: str
    labels: Mapping[str, str]
    formats: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"dim_{self.feed}"

    @property
    def member_columns(self) -> tuple[str, ...]:
        return self.source_id, *self.attributes, "source", self.match

    @cached_property
    def name_key(self) -> Column:
        """The match key derived from a candidate record's name."""
        return match_key(F.col(self.attributes[0]))

    @cached_property
    def ranked_record(self) -> Column:
        """A candidate record as a struct that sorts in survivorship order: source rank, then id, then attributes."""
        return nulls_last("rank", self.source_id, *self.attributes, "source")

    def labels_among(self, columns: Collection[str]) -> list[str]:
        """Return the subset of `columns` that this dimension provides."""
        return [label for label in self.labels if label in columns]

    def label_columns(self, labels: Sequence[str]) -> list[Column]:
        """Build an expression for each label from its dimension column, applying its formatter if it has one."""
        label_specs = [
            (label, F.col(self.labels[label]), self.formats.get(label))
            for label in labels
        ]
        return [
            (formatter(column) if formatter else column).alias(label)
            for label, column, formatter in label_specs
        ]


CUSTOMERS = Dimension(
    feed="customers",
    key="customer_key",
    source_id="customerid",
    attributes=("companyname", "country", "city", "region"),
    match="company_norm",
    order_column="c_ref",
    labels={
        "customer_key": "customer_key",
        "company_norm": "company_norm",
        "companyname": "companyname",
        "client": "companyname",
        "country": "country",
        "city": "city",
        "region": "region",
        "customer_source": "source",
    },
)
EMPLOYEES = Dimension(
    feed="employees",
    key="employee_key",
    source_id="employeeid",
    attributes=("name", "title", "country"),
    match="emp_norm",
    order_column="e_ref",
    labels={
        "employee_key": "employee_key",
        "emp_norm": "emp_norm",
        "employee": "emp_norm",
        "title": "title",
        "employee_country": "country",
        "employee_source": "source",
    },
    formats={"employee": lambda emp_norm: title_case(null_if_empty(emp_norm))},
)


class DimensionBuilder:
    """Builds a dimension from source records. Each step is planned lazily, on first access."""

    def __init__(self, dimension: Dimension, sources: Sequence[Source]):
        self.dimension = dimension
        self.sources = sources

    @cached_property
    def candidates(self) -> DataFrame:
        """The union of all source records, each with its match key and source `rank`."""
        dim = self.dimension
        records = union_all(
            conform_members(source, dim.feed, dim.source_id, dim.attributes)
            for source in self.sources
        )
        return records.withColumn(dim.match, dim.name_key)

    @cached_property
    def members(self) -> DataFrame:
        """The candidates deduplicated by match key, with all attributes taken from the surviving record."""
        *record_columns, match_column = self.dimension.member_columns
        survivors = self.candidates.groupBy(match_column).agg(
            F.min(self.dimension.ranked_record).alias("best")
        )
        return survivors.select(
            *(f"best.{column}" for column in record_columns), match_column
        )

    def with_keys(self, members: DataFrame) -> DataFrame:
        """Assign surrogate keys from 1 in match key order. The input must have one row for every member."""
        return number_rows(members, self.dimension.key, [self.dimension.match])

    @cached_property
    def table(self) -> DataFrame:
        """The dimension members with their surrogate keys."""
        return self.with_keys(self.members)

    def identities(self, mode: KeyMode = KeyMode.SOURCE) -> DataFrame:
        """Map each source id to its match key. Empty ids become null so that they never match in a join.

        An id with several names maps to the greatest match key, which has the largest surrogate key, so a lookup
        never duplicates an order.
        """
        dim = self.dimension
        records, scope_columns = (
            (self.candidates, ["source"])
            if mode is KeyMode.SOURCE
            else (self.members, [])
        )
        source_id = null_if_empty(F.col(dim.source_id)).alias(dim.source_id)
        return records.groupBy(source_id, *scope_columns).agg(
            F.max(dim.match).alias(dim.match)
        )

    def crosswalk(self) -> DataFrame:
        """Map each source id to its surrogate key, and flag whether the id belongs to the surviving record."""
        dim = self.dimension
        survivors = self.table.select(
            dim.match, dim.key, F.struct("source", dim.source_id).alias("kept")
        )
        is_survivor = F.col("kept") == F.struct("source", dim.source_id)
        mapped = look_up(
            self.identities().dropna(subset=dim.source_id),
            Lookup(survivors, [dim.match], "inner"),
        )
        return mapped.select(
            "source",
            dim.source_id,
            dim.key,
            dim.match,
            is_survivor.alias("is_survivor"),
        )

    def lookup(
        self,
        labels: Sequence[str],
        mode: KeyMode = KeyMode.SOURCE,
        how: str = "inner",
        members: DataFrame | None = None,
    ) -> Lookup:
        """Build the lookup that enriches conformed orders with `labels`, using materialized `members` if provided.

        Survivors are selected only if an attribute is requested, and surrogate keys are assigned only if the key is.
        """
        dim = self.dimension
        ids = self.identities(mode).withColumnRenamed(dim.source_id, dim.order_column)
        join_keys = (
            [dim.order_column, "source"]
            if mode is KeyMode.SOURCE
            else [dim.order_column]
        )
        if all(dim.labels[label] == dim.match for label in labels):
            return Lookup(
                ids.select(*join_keys, *dim.label_columns(labels)),
                join_keys,
                how,
                unique=True,
            )
        if members is None:
            members = self.table if dim.key in labels else self.members
        member_labels = members.select(
            F.col(dim.match).alias("_match"), *dim.label_columns(labels)
        )
        lookup_table = look_up(
            ids.withColumnRenamed(dim.match, "_match"),
            Lookup(member_labels, ["_match"], "inner"),
        )
        return Lookup(lookup_table.drop("_match"), join_keys, how, unique=True)


def flag_collisions(crosswalk: DataFrame, dimension: Dimension) -> DataFrame:
    """Add a `collides` flag to a crosswalk, true when another source uses the same id for a different member."""
    id_window = Window.partitionBy(dimension.source_id)
    return crosswalk.withColumn(
        "collides",
        F.min(dimension.key).over(id_window) != F.max(dimension.key).over(id_window),
    )


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Build one row per day, with its year, from the earliest to the latest fact `date`, with no gaps."""
    date_range = facts.agg(
        F.min("date").cast("date").alias("first"),
        F.max("date").cast("date").alias("last"),
    )
    years = date_range.withColumn(
        "year", F.explode(F.sequence(F.year("first"), F.year("last")))
    )
    start_date = F.greatest("first", F.make_date("year", F.lit(1), F.lit(1)))
    end_date = F.least("last", F.make_date("year", F.lit(12), F.lit(31)))
    return years.select(
        F.explode(F.sequence(start_date, end_date)).alias("date"), "year"
    )
