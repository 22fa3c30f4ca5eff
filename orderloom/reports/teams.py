"""Employee KPIs rolled up through the `sql` system's reporting hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import money_sum
from orderloom.operators.graphs import subtree_totals


def team_rollup(employees: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute team size and KPIs per employee record, covering the employee and all direct and indirect reports."""
    order_revenue = lines.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue")
    )
    employee_totals = (
        orders.join(order_revenue, "order_id", "left")
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("orders"),
            F.count("shipped_date").alias("delivered"),
            money_sum("revenue").alias("revenue"),
        )
    )
    hierarchy = employees.join(employee_totals, "employee_id", "left").select(
        "employee_id",
        "reports_to",
        F.lit(1).cast("long").alias("team_size"),
        F.zeroifnull("orders").alias("own_orders"),
        *(
            F.zeroifnull(measure).alias(f"team_{measure}")
            for measure in ("orders", "delivered", "revenue")
        ),
    )
    measures = ["team_size", "team_orders", "team_delivered", "team_revenue"]
    return subtree_totals(hierarchy, "employee_id", "reports_to", measures)
