"""Top-down forecast of next year's monthly revenue per customer country.

Most countries have too few orders to estimate their own trend or seasonality. Both are therefore estimated from total
revenue, and the forecast is allocated to countries by their recent revenue share.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import format_year_month
from orderloom.functions.numbers import money_sum
from orderloom.reports.dashboard import revenue_by
from orderloom.sources.scratch import materialize
from orderloom.warehouse.star import Star

GROWTH_YEARS = 3
# Half-life, in months, of the exponential decay used to compute each country's revenue share.
SHARE_HALF_LIFE = 12


def forecast_totals(history: dict[int, float]) -> list[float]:
    """Forecast the next 12 monthly totals from `history`, which is keyed by months ago (1 is the latest).

    Growth and seasonality use medians to be robust to outliers, such as a month with no sales or one huge order.
    """
    if not history:
        return [0.0] * 12
    num_years = (max(history) + 11) // 12
    monthly_totals = pd.Series(history).reindex(range(12 * num_years, 0, -1))
    by_year = pd.DataFrame(monthly_totals.to_numpy().reshape(num_years, 12))
    levels = by_year.mean(axis="columns")
    growth = by_year.diff().tail(GROWTH_YEARS).stack().median()
    level = max(levels.dropna().iloc[-1] + np.nan_to_num(growth), 0.0)
    seasonality = (
        by_year.div(levels.where(levels > 0), axis="index")
        .stack()
        .groupby(level=1)
        .median()
    )
    seasonality = seasonality.reindex(range(12)).fillna(1.0).clip(lower=0.01)
    return (level * seasonality / seasonality.mean()).tolist()


def forecast_revenue(star: Star, year: int) -> DataFrame:
    """Return forecast and actual revenue for each month of `year`, for every country with an earlier order."""
    first_month = year * 12
    monthly_df = materialize(revenue_by(star, "country", "month"), "monthly")
    months_ago = first_month - F.col("month")
    totals = (
        monthly_df.where(months_ago > 0)
        .groupBy(months_ago)
        .agg(money_sum("revenue").cast("double"))
    )
    forecast = F.lit(forecast_totals(dict(totals.collect())))

    decayed_revenue = F.when(
        months_ago > 0,
        F.col("revenue") * F.pow(F.lit(0.5), months_ago / SHARE_HALF_LIFE),
    )
    countries = monthly_df.groupBy("country").agg(
        F.sum(decayed_revenue).alias("weight"),
        F.array(
            *(
                money_sum(F.when(months_ago == -offset, F.col("revenue")))
                for offset in range(12)
            )
        ).alias("actuals"),
    )
    weighted_df = countries.dropna(subset="weight").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    share = F.zeroifnull(
        F.try_divide("weight", weighted_df.agg(F.sum("weight")).scalar())
    )
    country_months = weighted_df.select(
        "country",
        share.alias("share"),
        F.posexplode("actuals").alias("ahead", "actual_revenue"),
    )
    return country_months.select(
        "country",
        format_year_month(first_month + F.col("ahead")).alias("period"),
        "actual_revenue",
        (F.col("share") * forecast[F.col("ahead")]).alias("forecast_revenue"),
    )
