"""Customer revenue and order frequency reports. Customers are dimension members, so merged duplicates count once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import format_year_month
from orderloom.functions.numbers import money_sum, percent
from orderloom.operators.ordering import running_totals, top_rows_per_group
from orderloom.reports.dashboard import revenue_by
from orderloom.sources.scratch import materialize
from orderloom.warehouse.star import Star


def top_clients_per_country(star: Star, count: int = 5) -> DataFrame:
    """Return the top clients by revenue per country and year, with their share of the group's named-client revenue."""
    group_cols = ["country", "year"]
    client_revenue = materialize(revenue_by(star, *group_cols, "client"), "clients")
    top_clients = top_rows_per_group(
        client_revenue, count, group_cols, [F.desc("revenue"), "client"]
    )
    totals = client_revenue.groupBy(*group_cols).agg(
        money_sum("revenue").alias("market_revenue")
    )
    share = percent(F.col("revenue"), F.col("market_revenue"))
    return top_clients.join(totals, group_cols).select(
        *group_cols, "position", "client", "revenue", share.alias("share_pct")
    )


def rank_customers_by_revenue(star: Star) -> DataFrame:
    """Rank customers with positive lifetime revenue, highest first, with the cumulative share of that revenue."""
    lifetime_totals = star.totals("customer_key", "company_norm").select(
        "customer_key",
        "company_norm",
        F.col("total_orders").alias("orders"),
        F.col("total_revenue").alias("revenue"),
    )
    paying_customers = materialize(
        lifetime_totals.filter(F.col("revenue") > 0), "earning"
    )
    ranked = running_totals(
        paying_customers,
        [],
        [F.desc("revenue"), "customer_key"],
        "position",
        {"so_far": "revenue"},
    )
    total_revenue = paying_customers.agg(money_sum("revenue")).scalar()
    return ranked.withColumn(
        "cumulative_pct", percent(F.col("so_far"), total_revenue)
    ).drop("so_far")


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first order."""
    activity = star.facts("company_norm", "month").dropna(subset="month").distinct()
    with_cohort = activity.withColumn(
        "first_month", F.min("month").over(Window.partitionBy("company_norm"))
    )
    counts = with_cohort.groupBy("first_month", "month").agg(
        F.count("*").alias("active_customers")
    )
    # Every customer is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("first_month"))
    return counts.select(
        format_year_month(F.col("first_month")).alias("cohort"),
        (F.col("month") - F.col("first_month")).alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
    ).withColumn(
        "retention_pct", percent(F.col("active_customers"), F.col("cohort_size"))
    )


def order_history(star: Star) -> DataFrame:
    """Sequence each customer's dated orders across sources, with days since the previous order and running revenue."""
    order_cols = ("fact_key", "customer_key", "source", "date")
    history = running_totals(
        star.facts(*order_cols, "revenue").dropna(subset="date"),
        group_by=["customer_key"],
        order_by=["date", "fact_key"],
        position="order_number",
        sums={"revenue_to_date": "revenue"},
        earlier_maxima={"previous_date": "date"},
    )
    days_since_previous = F.datediff("date", "previous_date").alias(
        "days_since_previous"
    )
    return history.select(
        *order_cols, "order_number", days_since_previous, "revenue_to_date"
    )


def active_customers(star: Star, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct customers per country and year, with subtotals. A null grouping column means "all".

    One HyperLogLog sketch is built per country and year. Subtotals merge the sketches to avoid rescanning the facts.
    The default `lg_config_k` of 14 gives a relative error of about 0.8%.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("company_norm"), lg_config_k)
    non_null_facts = star.facts("country", "year", "company_norm").dropna()
    sketches = non_null_facts.groupBy("country", "year").agg(
        F.count("*").alias("orders"), sketch.alias("sketch")
    )
    return sketches.cube("country", "year").agg(
        F.sum("orders").alias("total_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
    )
