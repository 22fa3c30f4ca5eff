"""Data quality checks on how orders map to the customer and employee dimensions."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import money_sum
from orderloom.operators.groups import union_all
from orderloom.warehouse.dimensions import CUSTOMERS, EMPLOYEES, KeyMode
from orderloom.warehouse.facts import resolve_orders
from orderloom.warehouse.star import LiveStar


def idle_members(star: LiveStar) -> DataFrame:
    """Return customers and employees that have no fact rows and therefore appear in no report."""
    dimensions = {"customer": CUSTOMERS, "employee": EMPLOYEES}
    tables = star.dimension_tables()
    members = union_all(
        tables[dim.table].select(
            F.lit(name).alias("dimension"),
            F.col(dim.key).alias("member_key"),
            F.col(dim.match).alias("member_name"),
            "source",
        )
        for name, dim in dimensions.items()
    )
    fact_members = star.facts(*(dim.match for dim in dimensions.values())).toDF(
        *dimensions
    )
    active_members = fact_members.unpivot(
        [], list(dimensions), "dimension", "member_name"
    ).distinct()
    return members.join(
        active_members, ["member_name", "dimension"], "left_anti"
    ).select(*members.columns)


def employee_misattribution(star: LiveStar) -> DataFrame:
    """Compare each employee's orders and revenue across key modes, counting orders that legacy mode misattributes."""
    lookups = []
    for mode in KeyMode:
        for dim_build in (star.employees, star.customers):
            name = dim_build.dimension.match
            lookup = dim_build.lookup([name], mode, "left")
            lookups.append(
                replace(
                    lookup,
                    table=lookup.table.withColumnRenamed(name, f"{mode.value}_{name}"),
                )
            )
    orders = resolve_orders(
        star.orders.select("orderid", "source", "c_ref", "e_ref"),
        star.order_revenue,
        *lookups,
    )

    def attributed_employee(mode: KeyMode) -> Column:
        return F.when(
            F.col(f"{mode.value}_company_norm").isNotNull(),
            F.col(f"{mode.value}_emp_norm"),
        )

    attributions = orders.select(
        "revenue",
        attributed_employee(KeyMode.SOURCE)
        .eqNullSafe(attributed_employee(KeyMode.LEGACY))
        .alias("agreed"),
        *(attributed_employee(mode).alias(mode.value) for mode in KeyMode),
    ).unpivot(
        ["revenue", "agreed"], [mode.value for mode in KeyMode], "mode", "emp_norm"
    )
    is_legacy = F.col("mode") == KeyMode.LEGACY.value
    is_misattributed = ~F.col("agreed")
    employee_totals = attributions.groupBy("emp_norm").agg(
        F.count_if(~is_legacy).alias("orders"),
        money_sum(F.when(~is_legacy, F.col("revenue"))).alias("revenue"),
        F.count_if(is_legacy).alias("legacy_orders"),
        money_sum(F.when(is_legacy, F.col("revenue"))).alias("legacy_revenue"),
        F.count_if(is_legacy & is_misattributed).alias("wrongly_gained"),
        F.count_if(~is_legacy & is_misattributed).alias("wrongly_lost"),
    )
    employee_keys = star.employees.table.select("employee_key", "emp_norm")
    return employee_totals.join(employee_keys, "emp_norm").select(
        "employee_key", *employee_totals.columns
    )
