"""Churn model that predicts which customers will place no orders in the next year."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import money_sum
from orderloom.models.classifier import fit_classifier
from orderloom.sources.scratch import materialize
from orderloom.warehouse.star import Star

RECENT_DAYS = (90, 365, 730)


def churn_scores(star: Star, cutoff: date) -> DataFrame:
    """Return the 12-month churn probability and actual outcome for each customer with an order before `cutoff`.

    The model is trained on a snapshot from one year earlier, so all training labels are known at the cutoff.
    """
    age_days = F.datediff("as_of", "day")
    is_past = age_days > 0
    # Build the training snapshot (a year before the cutoff) and the scoring snapshot in a single pass.
    as_of = F.explode(F.array(F.add_months(F.lit(cutoff), -12), F.lit(cutoff)))
    snapshots = (
        star.facts("customer_key", "day", "revenue")
        .withColumn("as_of", as_of)
        .groupBy("customer_key", "as_of")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            *(
                F.count_if(is_past & (age_days <= days)).alias(f"orders_{days}d")
                for days in RECENT_DAYS
            ),
            F.min(F.when(is_past, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            money_sum(F.when(is_past, F.col("revenue"))).alias("revenue"),
            (
                F.count_if(~is_past & (F.col("day") < F.add_months("as_of", 12))) == 0
            ).alias("churned"),
        )
    )
    snapshots = materialize(snapshots.filter(F.col("past_orders") > 0), "histories")

    numeric_cols = [
        "past_orders",
        "recency",
        "tenure",
        "revenue",
        *(f"orders_{days}d" for days in RECENT_DAYS),
    ]
    avg_order_interval = (F.col("tenure") - F.col("recency") + 365) / F.col(
        "past_orders"
    )
    features = {
        f"log_{name}": F.log1p(F.greatest(F.col(name), F.lit(0)))
        for name in numeric_cols
    } | {
        "silent_years": F.col("recency") / 365,
        "log_missed_orders": F.log1p(F.col("recency") / avg_order_interval),
    }
    probability = fit_classifier(
        snapshots.filter(F.col("as_of") < cutoff), features, "churned"
    )
    scoring_df = snapshots.filter(F.col("as_of") == cutoff)
    return scoring_df.select(
        "customer_key", "past_orders", "churned", probability.alias("churn_score")
    )
