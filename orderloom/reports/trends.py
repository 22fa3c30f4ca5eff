"""Revenue and backlog trends. Windows run over yearly or daily aggregates, so the date range bounds their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import MONEY, money_sum, percent
from orderloom.reports.dashboard import revenue_by
from orderloom.warehouse.star import Star


def revenue_growth_by_country(star: Star) -> DataFrame:
    """Return annual revenue by country, with year-over-year growth where the previous calendar year had revenue."""
    prev_year_window = (
        Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    )
    annual_df = revenue_by(star, "country", "year").withColumn(
        "previous_revenue", F.max("revenue").over(prev_year_window)
    )
    prev_revenue = F.col("previous_revenue")
    return annual_df.withColumn(
        "growth_pct", percent(F.col("revenue") - prev_revenue, prev_revenue)
    )


def _aggregate_daily_activity(star: Star) -> DataFrame:
    """Aggregate order count, revenue and net backlog change for each day with an order or shipment."""
    order_totals_df = (
        star.facts("day", "shipped_day", "revenue")
        .dropna(subset="day")
        .groupBy("day", "shipped_day")
        .agg(F.count("*").alias("orders"), money_sum("revenue").alias("revenue"))
    )
    # If the ship date precedes the order date, remove the order from the backlog on its order date.
    exit_date = F.when(
        F.col("shipped_day").isNotNull(), F.greatest("day", "shipped_day")
    )
    placed_event = F.struct("day", "orders", "revenue", F.col("orders").alias("change"))
    shipped_event = F.struct(
        exit_date.alias("day"),
        F.lit(0).alias("orders"),
        F.lit(0).alias("revenue"),
        (-F.col("orders")).alias("change"),
    )
    events_df = order_totals_df.select(
        F.inline(F.array(placed_event, shipped_event))
    ).dropna(subset="day")
    return events_df.groupBy("day").agg(
        F.sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
        F.sum("change").alias("change"),
    )


def daily_kpi_calendar(star: Star, trailing_days: int = 28) -> DataFrame:
    """Return one row per day from the first order to the last, with running and trailing revenue and order backlog."""
    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_order_day = F.max(F.when(F.col("orders") > 0, F.col("day"))).over(
        unbounded_window
    )
    ranges_df = _aggregate_daily_activity(star).withColumns(
        {
            "running_revenue": F.sum("revenue").over(day_window),
            "backlog": F.sum("change").over(day_window),
            "until": F.least(
                F.date_sub(F.lead("day").over(day_window), 1), last_order_day
            ),
        }
    )
    # Forward-fill each active day over the inactive days after it, which fills date gaps without rescanning the facts.
    calendar_df = ranges_df.filter(F.col("day") <= F.col("until")).withColumn(
        "date", F.explode(F.sequence("day", "until"))
    )
    is_active_day = F.col("date") == F.col("day")
    revenue = F.when(is_active_day, F.col("revenue")).otherwise(F.lit(0).cast(MONEY))
    trailing_window = Window.orderBy("date").rowsBetween(
        1 - trailing_days, Window.currentRow
    )
    return calendar_df.select(
        "date",
        F.when(is_active_day, F.col("orders")).otherwise(0).alias("orders"),
        revenue.alias("revenue"),
        "running_revenue",
        F.sum(revenue).over(trailing_window).alias(f"revenue_{trailing_days}d"),
        "backlog",
    )
