"""Cluster company records by shared name or phone number, to link companies across changes to either."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import match_key, phone_key
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import Lookup, look_up
from orderloom.sources.scratch import materialize

# Placeholder match keys shared by many unrelated companies.
PLACEHOLDER_NAMES = ("", "unknown", "na")


def entity_clusters(records: DataFrame) -> DataFrame:
    """Cluster the members that are transitively linked by shared phones, given records with a `name` and a `phone`.

    Members that share a phone are linked only to the one with the smallest match key, so a switchboard number adds one
    edge per member rather than one per pair. A cluster is named after its smallest match key.
    """
    keyed = records.select(
        match_key(F.col("name")).alias("company_norm"),
        phone_key(F.col("phone")).alias("phone"),
    )
    keyed = materialize(keyed, "phones")
    linkable = keyed.dropna().filter(~F.col("company_norm").isin(*PLACEHOLDER_NAMES))
    by_phone = linkable.groupBy("phone").agg(
        F.min("company_norm").alias("first"), F.max("company_norm").alias("last")
    )
    shared_phones = Lookup(
        by_phone.filter(F.col("first") != F.col("last")), ["phone"], "inner"
    )
    non_root_members = connected_components(
        look_up(linkable, shared_phones).select("company_norm", "first")
    )
    non_root_members = non_root_members.toDF("company_norm", "cluster_name")

    members = keyed.select(
        "company_norm", F.col("company_norm").alias("cluster_name")
    ).unionByName(non_root_members)
    clustered = members.groupBy("company_norm").agg(
        F.min("cluster_name").alias("cluster_name")
    )
    with_counts = look_up(
        clustered,
        Lookup(non_root_members.groupBy("cluster_name").count(), ["cluster_name"]),
    )
    return with_counts.select(
        "company_norm",
        "cluster_name",
        (F.zeroifnull("count") + 1).alias("cluster_size"),
    )
