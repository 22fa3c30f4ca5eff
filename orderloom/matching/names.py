"""Fuzzy name matching to find likely duplicate customers with different match keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.scripts import damaged_form, latin_spellings
from orderloom.functions.text import is_ascii, match_key
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.similarity import edit_distance_pairs, trigram_pairs
from orderloom.sources.scratch import materialize
from orderloom.warehouse.dimensions import DimensionBuilder

# Shorter names produce false positive matches.
MIN_NAME_LENGTH = 8
# Match keys of the placeholder values entered when a name is missing.
PLACEHOLDER_NAMES = ("", "unknown", "na")


def find_edit_distance_matches(
    customers: DimensionBuilder, max_distance: int = 2
) -> DataFrame:
    """Return all pairs of customer names with a Levenshtein distance of at most `max_distance`."""
    return edit_distance_pairs(
        customers.candidates.select("company_norm"), max_distance, MIN_NAME_LENGTH
    )


def find_similar_names(
    customers: DimensionBuilder, threshold: float = 0.8
) -> DataFrame:
    """Return name pairs with high trigram similarity, which catches reordered words and missing legal suffixes."""
    return trigram_pairs(
        customers.candidates.select("company_norm"), threshold, MIN_NAME_LENGTH
    )


def lost_accent_matches(
    sql_customers: DataFrame, access_customers: DataFrame
) -> DataFrame:
    """Match `sql` names whose accented characters were corrupted to '?' with all compatible intact `access` names."""
    corrupted_df = sql_customers.filter(F.col("company_name").contains("?")).select(
        "customer_id", "company_name"
    )
    intact_df = access_customers.select(
        F.col("company").alias("access_company")
    ).distinct()
    intact_df = intact_df.filter(
        ~F.col("access_company").contains("?") & ~is_ascii(F.col("access_company"))
    )
    return look_up(
        corrupted_df.withColumn("form", damaged_form(F.col("company_name"))),
        Lookup(
            intact_df.withColumn("form", damaged_form(F.col("access_company"))),
            ["form"],
            "inner",
        ),
    ).drop("form")


def _with_latin_names(df: DataFrame) -> DataFrame:
    """Add the `latin_name` and `alternative` transliterations, both derived solely from `company_norm`."""
    name = F.col("company_norm")
    non_ascii_df = (
        df.filter(~is_ascii(name))
        .withColumn("latin", latin_spellings(name))
        .select(*df.columns, "latin.*")
    )
    ascii_df = df.filter(is_ascii(name)).select(
        "*", name.alias("latin_name"), name.alias("alternative")
    )
    return materialize(ascii_df.union(non_ascii_df), "spelled")


def find_cross_script_matches(dimension: DataFrame) -> DataFrame:
    """Return the customer dimension members whose names match after transliteration.

    Rows with `spelling` 'usual' share their `latin_name` with other members and should be merged. Rows with
    'alternative' are only match candidates: a second common transliteration exactly equals another member's name.
    `merged_key` is the minimum customer key per `matched_name` and `spelling`.
    """
    members = _with_latin_names(
        dimension.select("customer_key", "company_norm", "source")
    )
    is_latin = F.col("company_norm") == F.col("latin_name")
    alternative = F.when(
        is_latin | (F.col("alternative") != F.col("latin_name")), F.col("alternative")
    )
    spellings = F.stack(
        F.lit(2), F.lit("usual"), "latin_name", F.lit("alternative"), alternative
    )
    candidates = members.select("*", spellings.alias("spelling", "matched_name")).drop(
        "alternative"
    )

    join_keys = ["spelling", "matched_name"]
    is_cross_script = F.bool_or(is_latin) & F.bool_or(~is_latin)
    groups = candidates.groupBy(*join_keys).agg(
        F.min("customer_key").alias("merged_key"),
        F.when(F.col("spelling") == "usual", F.count("*") > 1)
        .otherwise(is_cross_script)
        .alias("matches"),
    )
    groups = materialize(groups.filter("matches").drop("matches"), "script-groups")
    return look_up(candidates, Lookup(groups, join_keys, "inner")).select(
        *candidates.columns, "merged_key"
    )


def match_overseas_accounts(accounts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Match named overseas accounts to each other and to the customer dimension on `latin_name`.

    `first_account` is the minimum account ID for that name. `customer_key` is the minimum matching dimension key,
    or null if there is no match.
    """
    named_df = accounts.select(
        "customer_id",
        "company_name",
        match_key(F.col("company_name")).alias("company_norm"),
    )
    named_df = _with_latin_names(
        named_df.filter(~F.col("company_norm").isin(*PLACEHOLDER_NAMES))
    )
    members = _with_latin_names(dimension.select("customer_key", "company_norm"))
    matches = (
        named_df.unionByName(members, allowMissingColumns=True)
        .groupBy("latin_name")
        .agg(F.min("customer_id"), F.count("customer_id"), F.min("customer_key"))
        .toDF("latin_name", "first_account", "accounts", "customer_key")
    )
    return look_up(named_df, Lookup(matches, ["latin_name"], "inner")).select(
        "customer_id", "company_name", *matches.columns
    )
