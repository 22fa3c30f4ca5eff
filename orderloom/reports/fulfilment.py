"""Shipping lead time and pending order aging reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import money_sum
from orderloom.sources.scratch import materialize
from orderloom.warehouse.star import Star

# Inclusive upper bound of each age band, in days.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-365": 365}


def shipping_lead_time(star: Star) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum lead time in days per customer country and year.

    Percentiles are exact. They are computed from a histogram of lead times to avoid sorting each group's orders.
    """
    group_cols = ["country", "year"]
    lead_times = star.facts(*group_cols, "day", "shipped_day").withColumn(
        "days", F.datediff("shipped_day", "day")
    )
    histogram = (
        lead_times.groupBy(*group_cols, "days")
        .count()
        .dropna()
        .filter(F.col("days") >= 0)
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("days")),
            "orders": F.sum("count").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("orders") * percent, F.col("days"))
        )

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("shipped_orders"),
        (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def pending_order_aging(star: Star) -> DataFrame:
    """Aggregate undelivered orders and revenue by employee and age band, as of the latest order date."""
    employee_cols = ["employee_key", "emp_norm"]
    is_pending = F.col("delivered") == 0
    # Delivered orders are only needed to find the latest order date, so collapse them to one row per day.
    daily_totals = (
        star.facts(*employee_cols, "day", "delivered", "revenue")
        .groupBy(
            *(
                F.when(is_pending, F.col(column)).alias(column)
                for column in employee_cols
            ),
            "day",
            "delivered",
        )
        .agg(F.count("*").alias("orders"), money_sum("revenue").alias("revenue"))
    )
    daily_totals = materialize(daily_totals, "pending")
    with_age = daily_totals.filter(is_pending).withColumn(
        "age", F.datediff(daily_totals.agg(F.max("day")).scalar(), "day")
    )
    band = F.when(F.isnull("age"), "undated")
    for label, max_age in AGE_BANDS.items():
        band = band.when(F.col("age") <= max_age, label)
    return with_age.groupBy(
        *employee_cols,
        band.otherwise(f"over {max(AGE_BANDS.values())}").alias("age_band"),
    ).agg(
        F.sum("orders").alias("pending_orders"),
        money_sum("revenue").alias("pending_revenue"),
    )
