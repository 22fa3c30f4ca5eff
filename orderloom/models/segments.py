"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import money_sum
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize_measured
from orderloom.warehouse.star import Star

RFM_FEATURES = ("recency_days", "orders", "revenue")


def segment_customers(
    star: Star, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Assign a k-means `segment` to each customer with a dated order, using standardized log-scaled `RFM_FEATURES`."""
    totals = (
        star.facts("customer_key", "day", "revenue")
        .dropna(subset="day")
        .groupBy("customer_key")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("orders"),
            money_sum("revenue").alias("revenue"),
        )
    )
    totals, metrics = materialize_measured(
        totals, "customers", latest=F.unix_date(F.max("last_day"))
    )
    recency = F.lit(metrics["latest"]).cast("int") - F.unix_date("last_day")
    customers = totals.select(
        "customer_key", recency.alias("recency_days"), "orders", "revenue"
    )
    if metrics["latest"] is None:
        return customers.withColumn("segment", F.lit(0))

    log_features = [
        F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0.0)))
        for feature in RFM_FEATURES
    ]
    stats = customers.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = [
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=20, tol=0.02, predictionCol="segment"
        ).fit(features_df)

    # Try several seeds, since a single initialization can converge to a poor local optimum.
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_kmeans, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
