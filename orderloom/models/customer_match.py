"""Record linkage model for `sql` and `access` customers, trained on manually reviewed pairs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import canonical_id
from orderloom.functions.text import (
    jaccard,
    match_key,
    null_if_empty,
    phone_key,
    trigrams,
)
from orderloom.models.classifier import fit_classifier
from orderloom.operators.joins import Lookup, look_up
from orderloom.sources.scratch import materialize
from orderloom.warehouse.staging import stage_customers

# Text fields to compare, mapping each `sql` column to its staged `access` equivalent.
COMPARISON_COLUMNS = {
    "company_name": "companyname",
    "contact_name": "contactname",
    "address": "address",
    "city": "city",
    "postal_code": "postalcode",
    "country": "country",
}


def _comparison_fields(columns: Iterable[str]) -> Column:
    return F.array(*columns, phone_key(F.col("phone")))


def _similarity(a: Column, b: Column) -> Column:
    """Return the trigram Jaccard similarity (0 to 1) of two match keys, or null if either is missing."""
    return F.when(
        (a != "") & (b != ""),
        F.when(a == b, 1.0).otherwise(jaccard(trigrams(a), trigrams(b))),
    )


def score_pairs(
    reviews: DataFrame,
    sql_customers: DataFrame,
    access_customers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Score the pairs reviewed on or after `cutoff` with a model trained on earlier labeled reviews.

    Duplicate `access` IDs resolve to the record whose name sorts last, consistent with the crosswalk.
    """
    sql_records = sql_customers.select(
        F.col("customer_id").alias("sql_customer_id"),
        _comparison_fields(COMPARISON_COLUMNS).alias("a"),
    )
    access_records = (
        stage_customers(access_customers)
        .groupBy(null_if_empty(F.col("customer_source_id")).alias("access_customer_id"))
        .agg(
            F.max(
                F.struct(
                    "company_norm",
                    _comparison_fields(COMPARISON_COLUMNS.values()).alias("card"),
                )
            )["card"].alias("b")
        )
    )
    pairs = look_up(
        reviews.withColumn(
            "access_customer_id", canonical_id(F.col("access_customer_id"))
        ),
        Lookup(sql_records, ["sql_customer_id"]),
        Lookup(access_records, ["access_customer_id"]),
    )
    similarities = F.zip_with(
        F.transform("a", match_key), F.transform("b", match_key), _similarity
    )
    is_past = F.col("reviewed_at").cast("date") < cutoff
    pairs = materialize(
        pairs.select(
            "review_id", "is_same", is_past.alias("past"), similarities.alias("alike")
        ),
        "pairs",
    )

    features = {}
    for index, field in enumerate([*COMPARISON_COLUMNS, "phone"]):
        similarity = F.col("alike")[index]
        # Center on 0 so that a missing field, imputed with 0, is neutral.
        features[f"{field}_similarity"] = similarity - 0.5
        features[f"{field}_equal"] = (similarity == 1).cast("int") - 0.5
    probability = fit_classifier(
        pairs.filter("past").dropna(subset="is_same"), features, "is_same", penalty=0.02
    )
    scored_df = pairs.filter(~F.col("past")).select(
        "review_id", "is_same", probability.alias("score")
    )
    return scored_df.withColumn("predicted_same", F.col("score") >= 0.5)
