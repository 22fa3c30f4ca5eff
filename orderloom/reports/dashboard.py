"""Chart datasets for the dashboard and the analyst report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import money_sum, percent
from orderloom.operators.groups import most_frequent, stratified_sample
from orderloom.operators.ordering import top_rows
from orderloom.sources.scratch import materialize
from orderloom.warehouse.star import Star, FactAggregator

VIEW_COLUMNS = (
    "fact_key",
    "orderid",
    "source",
    "date",
    "year",
    "status",
    "client",
    "employee",
    "country",
    "revenue",
)
POINT_COLUMNS = ("year", "client", "employee", "status")


def view(star: Star) -> DataFrame:
    """Return one row per order with display labels. `country` comes from the customer and `source` from the order."""
    return star.facts(*VIEW_COLUMNS)


def preview(star: Star, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows of the dashboard view."""
    return star.first_facts(num_rows, *VIEW_COLUMNS)


def denormalise_facts(star: Star) -> DataFrame:
    """Return facts with the customer's and employee's name, country and source. Empty employee names become null."""
    customer_cols = ("companyname", "country", "customer_source")
    employee_cols = ("emp_norm", "employee_country", "employee_source")
    facts = star.facts(
        "fact_key",
        "source",
        "revenue",
        "customer_key",
        "employee_key",
        *customer_cols,
        *employee_cols
    )
    return facts.withColumn("emp_norm", F.nullif("emp_norm", F.lit("")))


def sales_by_year_client_employee(star: FactAggregator) -> DataFrame:
    """Aggregate sales into data points for the 3D chart, each with its most frequent order source."""
    return (
        star.totals(*POINT_COLUMNS, "source")
        .groupBy(*POINT_COLUMNS)
        .agg(
            money_sum("total_revenue").alias("total_revenue"),
            F.sum("total_orders").alias("order_count"),
            most_frequent(F.col("source"), F.col("total_orders")).alias("source"),
        )
    )


def sample_points(star: FactAggregator, per_stratum: int = 200) -> DataFrame:
    """Return a deterministic sample of the 3D chart's points, stratified by year and status, small enough to plot."""
    points = star.totals(*POINT_COLUMNS).select(
        *POINT_COLUMNS, "total_revenue", F.col("total_orders").alias("order_count")
    )
    return stratified_sample(
        materialize(points, "points"),
        ["year", "status"],
        ["client", "employee"],
        per_stratum,
    )


def sales_by_year_employee(star: FactAggregator) -> DataFrame:
    """Return revenue per year, employee and delivery status."""
    return star.totals("year", "employee", "status").select(
        "year", "employee", "status", "total_revenue"
    )


def revenue_by(star: FactAggregator, *group_cols: str) -> DataFrame:
    """Return total `revenue` grouped by the given columns."""
    return star.totals(*group_cols).select(
        *group_cols, F.col("total_revenue").alias("revenue")
    )


def order_count_by_country(star: FactAggregator) -> DataFrame:
    """Count orders per customer country."""
    return star.order_counts("country").toDF("country", "order_count")


def delivery_status_share(star: FactAggregator) -> DataFrame:
    """Count orders per delivery status, largest first, with percentages rounded half-even to one decimal place."""
    counts = star.order_counts("status").toDF("status", "orders")
    share = percent(F.col("orders"), F.sum("orders").over(Window.partitionBy()))
    return counts.withColumn("pct", F.bround(share, 1)).orderBy(
        F.desc("orders"), "status"
    )


def top_employees(star: FactAggregator, count: int = 10) -> DataFrame:
    """Return the top employees by revenue, breaking ties by name ascending."""
    return top_rows(
        revenue_by(star, "employee"), count, [F.desc("revenue"), "employee"]
    )


def top_countries(star: FactAggregator, count: int = 15) -> DataFrame:
    """Return the top customer countries by order count, breaking ties by name ascending."""
    return top_rows(
        order_count_by_country(star), count, [F.desc("order_count"), "country"]
    )


def ranking_panels(star: FactAggregator, bars: int = 8) -> DataFrame:
    """Return the top employees and countries in reverse rank order, since horizontal bar charts draw bottom-up."""

    def build_panel(name: str, ranking: DataFrame) -> DataFrame:
        reverse_rank = F.row_number().over(Window.orderBy(F.desc("rank")))
        return ranking.toDF("rank", "label", "value").select(
            F.lit(name).alias("panel"),
            reverse_rank.alias("position"),
            "label",
            F.col("value").cast("double"),
        )

    return build_panel("employees", top_employees(star, bars)).unionByName(
        build_panel("countries", top_countries(star, bars))
    )
