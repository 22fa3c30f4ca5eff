"""Check model accuracy on the holdout year and verify that holdout labels do not leak into the models."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.models.churn import churn_scores
from orderloom.models.classifier import fit_classifier
from orderloom.models.customer_match import score_pairs
from orderloom.models.delivery_risk import delivery_risk
from orderloom.models.forecast import forecast_revenue, forecast_totals
from orderloom.models.queries import CUTOFF
from orderloom.models.segments import RFM_FEATURES, segment_customers
from orderloom.sources.tables import read_table, read_tables, create_small_dataframe
from orderloom.warehouse.star import LiveStar, StoredStar
from tests.support import data_folder


@pytest.fixture(scope="module")
def star(spark):
    columns = ("customer_key", "country", "date", "delivered", "revenue")
    return LiveStar.from_exports(spark, data_folder("sf0.1")).flattened(*columns)


def filter_before_cutoff(star):
    return StoredStar(star.fact.where(F.year("date") < CUTOFF.year))


def to_indexed_pandas(df, *index_columns):
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(index_columns), verify_integrity=True)
        .sort_index()
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_customer_matching(spark):
    reviews, *customer_tables = read_tables(
        spark,
        data_folder("sf0.1"),
        "match_reviews",
        "sql_customers",
        "access_customers",
    )
    is_holdout = F.year("reviewed_at") >= CUTOFF.year
    scored = to_indexed_pandas(
        score_pairs(reviews, *customer_tables, CUTOFF), "review_id"
    )
    assert len(scored) == reviews.where(is_holdout).count()
    assert scored.score.between(0, 1).all()
    labeled = scored.dropna().astype({"is_same": bool})
    true_positives = (labeled.is_same & labeled.predicted_same).sum()
    assert (
        2 * true_positives / (labeled.is_same.sum() + labeled.predicted_same.sum())
        >= 0.82
    )

    flipped_reviews = reviews.withColumn("is_same", F.col("is_same") != is_holdout)
    np.testing.assert_allclose(
        to_indexed_pandas(
            score_pairs(flipped_reviews, *customer_tables, CUTOFF), "review_id"
        ).score,
        scored.score,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delivery_risk(spark, scale):
    orders = read_table(spark, data_folder(scale), "sql_orders")
    scored = to_indexed_pandas(delivery_risk(orders, CUTOFF), "order_id")
    assert area_under_curve(scored.risk, scored.is_late) >= 0.75

    masked_orders = orders.withColumn(
        "shipped_date",
        F.when(F.year("order_date") < CUTOFF.year, F.col("shipped_date")),
    )
    np.testing.assert_allclose(
        to_indexed_pandas(delivery_risk(masked_orders, CUTOFF), "order_id").risk,
        scored.risk,
    )


def test_delivery_risk_scores_orders_with_missing_and_unseen_values(spark, odd_exports):
    scored = to_indexed_pandas(
        delivery_risk(read_table(spark, odd_exports, "sql_orders"), CUTOFF), "order_id"
    )
    assert -9000005 in scored.index
    assert scored.risk.between(0, 1).all()


def test_churn(star):
    scored = to_indexed_pandas(churn_scores(star, CUTOFF), "customer_key")
    facts = star.facts("customer_key", "year").toArrow().to_pandas()
    assert (
        scored.past_orders.to_dict()
        == facts[facts.year < CUTOFF.year].customer_key.value_counts().to_dict()
    )
    assert (
        scored.churned
        != scored.index.isin(facts[facts.year == CUTOFF.year].customer_key)
    ).all()
    assert area_under_curve(scored.churn_score, scored.churned) >= 0.82

    without_holdout = to_indexed_pandas(
        churn_scores(filter_before_cutoff(star), CUTOFF), "customer_key"
    )
    np.testing.assert_allclose(without_holdout.churn_score, scored.churn_score)


def test_revenue_forecast(star):
    forecast = to_indexed_pandas(
        forecast_revenue(star, CUTOFF.year), "country", "period"
    ).astype(float)
    assert (forecast.forecast_revenue >= 0).all()
    assert (forecast.groupby("country").size() == 12).all()
    actual = to_indexed_pandas(
        star.totals("country", "period"), "country", "period"
    ).total_revenue.astype(float)
    assert forecast.actual_revenue.equals(
        actual.reindex(forecast.index, fill_value=0.0)
    )
    monthly = forecast.groupby("period").sum()
    assert (
        monthly.forecast_revenue - monthly.actual_revenue
    ).abs().sum() <= 0.1 * monthly.actual_revenue.sum()

    without_holdout = to_indexed_pandas(
        forecast_revenue(filter_before_cutoff(star), CUTOFF.year), "country", "period"
    )
    np.testing.assert_allclose(
        without_holdout.forecast_revenue, forecast.forecast_revenue
    )


@pytest.mark.parametrize(
    "history",
    [
        {},
        {1: 5.0},
        {30: 5.0},
        {1: -5.0, 2: 0.0},
        {1: 1.0, 13: 100.0},
        {2: 1.0, 900: 3.0},
    ],
)
def test_forecasts_are_finite_for_short_and_irregular_histories(history):
    totals = forecast_totals(history)
    assert len(totals) == 12
    assert all(0 <= total < 1000 for total in totals)


def test_segments_explain_most_of_the_variance(star):
    customers = to_indexed_pandas(segment_customers(star), "customer_key")
    log_features = np.log1p(customers[list(RFM_FEATURES)].astype(float).clip(lower=0))
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = standardized - standardized.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.35 * (standardized**2).sum().sum()


def test_segmentation_handles_fewer_customers_than_segments(spark):
    order_dates = {
        1: datetime(2020, 1, 1, 23),
        2: datetime(2020, 1, 1),
        3: datetime(2020, 1, 4),
        4: None,
    }
    rows = [
        (customer_key, order_date, Decimal(-1))
        for customer_key, order_date in order_dates.items()
    ]
    star = StoredStar(
        create_small_dataframe(
            spark,
            rows,
            "customer_key bigint, date timestamp_ntz, revenue decimal(37,8)",
        )
    )
    customers = to_indexed_pandas(segment_customers(star), "customer_key")
    assert customers.recency_days.to_dict() == {1: 3, 2: 3, 3: 0}
    assert customers.segment[1] == customers.segment[2] != customers.segment[3]


@pytest.mark.parametrize("outcome", [True, False])
def test_single_class_training_data_yields_constant_probability(spark, outcome):
    training_df = spark.range(3).withColumn("happened", F.lit(outcome))
    probability_col = fit_classifier(training_df, {"id": F.col("id")}, "happened")
    (probability,) = {
        value for (value,) in training_df.select(probability_col).collect()
    }
    assert (probability > 0.5) == outcome
