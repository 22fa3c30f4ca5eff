"""Model queries over a folder of Parquet exports, with the last full year of orders as the holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.numbers import decimals_as_doubles
from orderloom.models.churn import churn_scores
from orderloom.models.customer_match import score_pairs
from orderloom.models.delivery_risk import delivery_risk
from orderloom.models.forecast import forecast_revenue
from orderloom.models.segments import segment_customers
from orderloom.sources.tables import read_table, read_tables
from orderloom.warehouse.star import LiveStar

CUTOFF = date(2024, 1, 1)


def customer_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match probability for each record pair reviewed on or after the cutoff."""
    return score_pairs(
        *read_tables(
            spark, folder, "match_reviews", "sql_customers", "access_customers"
        ),
        CUTOFF
    )


def delivery_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late-shipment probability for each `sql` order placed on or after the cutoff."""
    return delivery_risk(read_table(spark, folder, "sql_orders"), CUTOFF)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual revenue per country for each month of the cutoff year."""
    return decimals_as_doubles(
        forecast_revenue(LiveStar.from_exports(spark, folder), CUTOFF.year)
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return decimals_as_doubles(segment_customers(LiveStar.from_exports(spark, folder)))


def customer_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's probability of placing no orders in the year after the cutoff."""
    return churn_scores(LiveStar.from_exports(spark, folder), CUTOFF)
