"""Predict which orders will ship late or never ship, using only features available at order time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.models.classifier import fit_classifier
from orderloom.operators.joins import Lookup, look_up
from orderloom.sources.scratch import materialize_measured

# Pseudo-count of orders used to smooth each category's late rate toward the overall rate.
PRIOR_ORDERS = 30


def delivery_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return the actual `is_late` label and predicted `risk` for `sql` orders placed on or after `cutoff`.

    The model is trained on earlier orders, with categorical features target-encoded as the log-odds of being late.
    Encoding takes one aggregation regardless of cardinality, and unseen values fall back to the overall rate.
    """
    lead_time_days = F.datediff("required_date", "order_date")
    categories = {
        "carrier": F.col("ship_via"),
        "destination": F.col("ship_country"),
        "month": F.month("order_date"),
        "weeks_allowed": F.floor(lead_time_days / 7),
    }
    labeled_df = orders.dropna(subset=["order_date", "required_date"]).select(
        "order_id",
        (
            F.isnull("shipped_date") | (F.col("shipped_date") > F.col("required_date"))
        ).alias("is_late"),
        (F.col("order_date").cast("date") < cutoff).alias("past"),
        F.log1p(F.greatest(lead_time_days, F.lit(0))).alias("log_days_allowed"),
        F.log1p(F.abs("freight")).alias("log_freight"),
        *(
            F.concat_ws("", value.cast("string")).alias(name)
            for name, value in categories.items()
        ),
    )
    unpivoted_df = labeled_df.filter("past").unpivot(
        "is_late", list(categories), "category", "value"
    )
    rates = unpivoted_df.groupBy("category", "value").agg(
        F.count("*").alias("orders"), F.count_if("is_late").alias("late")
    )
    rates, metrics = materialize_measured(
        rates, "late-rates", overall=(F.sum("late") + 1) / (F.sum("orders") + 2)
    )
    overall_rate = metrics["overall"] or 0.5
    smoothed_rate = (F.col("late") + PRIOR_ORDERS * overall_rate) / (
        F.col("orders") + PRIOR_ORDERS
    )
    log_odds_ratio = F.log(
        smoothed_rate / (1 - smoothed_rate) * (1 - overall_rate) / overall_rate
    )

    def build_encoding_lookup(name: str) -> Lookup:
        table = rates.filter(F.col("category") == name).select(
            F.col("value").alias(name), log_odds_ratio.alias(f"{name}_lift")
        )
        return Lookup(table, [name])

    encoded_df = look_up(labeled_df, *map(build_encoding_lookup, categories))
    feature_cols = [
        "log_days_allowed",
        "log_freight",
        *(f"{name}_lift" for name in categories),
    ]
    features = {name: F.col(name) for name in feature_cols} | {
        "no_freight": F.isnull("log_freight")
    }
    risk = fit_classifier(encoded_df.filter("past"), features, "is_late")
    return encoded_df.filter(~F.col("past")).select(
        "order_id", "is_late", risk.alias("risk")
    )
