"""Order facts: conformed order headers enriched with line revenue and customer and employee surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import MONEY, money_sum
from orderloom.operators.joins import HotKeys, Lookup, look_up
from orderloom.warehouse.conform import ORDER_COLUMNS

FACT_COLUMNS = (*ORDER_COLUMNS, "revenue", "customer_key", "employee_key")
REJECT_COLUMNS = (*ORDER_COLUMNS, "revenue", "reason")
ORDER_KEY_COLUMNS = ["orderid", "source"]


def aggregate_order_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines into a `line_count` and gross `revenue` per order, including orders without a header."""
    return lines.groupBy(*ORDER_KEY_COLUMNS).agg(
        F.count("*").alias("line_count"), money_sum("amount").alias("revenue")
    )


def resolve_orders(
    orders: DataFrame,
    order_revenue: DataFrame,
    *dimension_lookups: Lookup,
    hot_keys: HotKeys | None = None
) -> DataFrame:
    """Enrich orders with their `revenue` and dimension labels."""
    revenue_lookup = Lookup(
        order_revenue.select(*ORDER_KEY_COLUMNS, "revenue"),
        ORDER_KEY_COLUMNS,
        may_broadcast=False,
        unique=True,
    )
    return fill_missing_revenue(
        look_up(orders, revenue_lookup, *dimension_lookups, hot_keys=hot_keys)
    )


def fill_missing_revenue(orders: DataFrame) -> DataFrame:
    """Set the joined `revenue` to 0 for orders that have no lines or no id."""
    revenue = F.when(F.col("orderid") != "", F.col("revenue"))
    return orders.withColumn("revenue", F.coalesce(revenue, F.lit(0).cast(MONEY)))


def reject_reason(customer_column: str, employee_column: str) -> Column:
    """Return which dimension lookup failed: 'customer', 'employee' or 'both'. Null if both matched."""
    no_customer = F.isnull(customer_column)
    no_employee = F.isnull(employee_column)
    return (
        F.when(no_customer & no_employee, "both")
        .when(no_customer, "customer")
        .when(no_employee, "employee")
    )
