"""Order, delivery and gross revenue KPIs, overall and by country, employee and month.

Revenue includes undelivered orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import percent
from orderloom.functions.text import match_key
from orderloom.operators.groups import most_frequent
from orderloom.warehouse.star import Star, FactAggregator, added_up


def overall(star: FactAggregator) -> DataFrame:
    """Return one row of overall KPIs, including the percentage delivered. All are zero if there are no facts."""
    delivered_rate = F.zeroifnull(percent(F.col("delivered"), F.col("total_orders")))
    return star.totals().select(
        "total_orders",
        "delivered",
        "not_delivered",
        "total_revenue",
        delivered_rate.alias("delivered_rate"),
    )


def by_country(star: FactAggregator) -> DataFrame:
    """Return KPIs per customer country (not normalised), sorted by order count descending."""
    return star.totals("country").orderBy(F.desc("total_orders"), "country")


def by_employee(star: FactAggregator) -> DataFrame:
    """Return KPIs per named employee with at least one order, sorted by order count descending."""
    return (
        star.totals("emp_norm")
        .filter(F.col("emp_norm") != "")
        .orderBy(F.desc("total_orders"), "emp_norm")
    )


def by_month(star: FactAggregator) -> DataFrame:
    """Return KPIs per month with at least one order, in chronological order."""
    return star.totals("period").orderBy("period")


def kpis_by_source_and_country(star: FactAggregator) -> DataFrame:
    """Return KPIs per order source and customer country, showing each source system's contribution."""
    return star.totals("source", "country")


def kpis_by_normalised_country(star: FactAggregator) -> DataFrame:
    """Return KPIs per country, ignoring case, accents and padding, labelled with the spelling with the most orders."""
    country_totals = star.totals("country").withColumn(
        "country_key", match_key(F.col("country"))
    )
    return (
        country_totals.filter(F.col("country").rlike(r"(?U)\S"))
        .groupBy("country_key")
        .agg(
            most_frequent(F.col("country"), F.col("total_orders")).alias("country"),
            F.count("*").alias("spellings"),
            *added_up(),
        )
    )


def cube(
    star: FactAggregator, dims: tuple[str, ...] = ("year", "country", "employee")
) -> DataFrame:
    """Compute KPI subtotals for every combination of the dimensions in `dims`.

    A null dimension means "all". `rolled_up` is the grouping id, with the first dimension as the most significant bit.
    Facts are pre-aggregated at the finest grain so that the cube only expands aggregated rows.
    """
    subtotals = (
        star.totals(*dims)
        .cube(*dims)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *added_up())
    )
    return subtotals.select(
        "rolled_up", *(column for column in subtotals.columns if column != "rolled_up")
    )


def order_value_quantiles(
    star: Star, percentiles: tuple[int, ...] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate order revenue percentiles per source and year, with a relative rank error of at most 1 / `accuracy`."""
    estimates = F.percentile_approx(
        F.col("revenue").cast("double"), [p / 100 for p in percentiles], accuracy
    )
    dated_facts = star.facts("source", "year", "revenue").dropna(subset="year")
    stats = dated_facts.groupBy("source", "year").agg(
        F.count("*").alias("total_orders"), estimates.alias("estimates")
    )
    percentile_cols = {
        f"p{percentile}": F.col("estimates")[index]
        for index, percentile in enumerate(percentiles)
    }
    return stats.withColumns(percentile_cols).drop("estimates")
