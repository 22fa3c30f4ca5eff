"""Customer deduplication queries over a folder of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.matching import clusters, merges, names
from orderloom.sources.tables import read_table, read_tables
from orderloom.warehouse.star import LiveStar


def customer_merge_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers merged from multiple records, along with their conflicting fields."""
    return merges.build_merge_log(LiveStar.from_exports(spark, folder).customers)


def customer_golden_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's surviving record, with missing values filled from its duplicates."""
    return merges.build_golden_records(LiveStar.from_exports(spark, folder).customers)


def lost_accent_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intact `access` spellings of `sql` names whose accented characters were corrupted to '?'."""
    return names.lost_accent_matches(
        *read_tables(spark, folder, "sql_customers", "access_customers")
    )


def fuzzy_customer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of customer names with an edit distance of 1 or 2."""
    return names.find_edit_distance_matches(
        LiveStar.from_exports(spark, folder).customers
    )


def similar_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of customer names with a trigram similarity of at least 0.8."""
    return names.find_similar_names(LiveStar.from_exports(spark, folder).customers)


def cross_script_customer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers whose names match after transliteration to Latin script."""
    return names.find_cross_script_matches(
        LiveStar.from_exports(spark, folder).customers.table
    )


def overseas_customer_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Match each overseas account to the accounts and the customer with the same transliterated name."""
    customers = LiveStar.from_exports(spark, folder).customers.table
    return names.match_overseas_accounts(
        read_table(spark, folder, "overseas_customers"), customers
    )


def customer_entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers that are transitively linked by shared phone numbers."""
    sql_df, access_df = read_tables(spark, folder, "sql_customers", "access_customers")
    records = sql_df.select("company_name", "phone").union(
        access_df.select("company", "business_phone")
    )
    return clusters.entity_clusters(records.toDF("name", "phone"))
