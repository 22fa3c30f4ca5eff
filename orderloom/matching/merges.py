"""Build the merge log and golden records for the customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.warehouse.dimensions import DimensionBuilder

BACKFILL_COLUMNS = ("country", "city", "region")


def build_merge_log(customers: DimensionBuilder) -> DataFrame:
    """Return the surviving record, per-source counts and distinct value counts for each member with duplicates."""
    source_counts = {
        f"{source.name}_records": F.count_if(F.col("source") == source.name)
        for source in customers.sources
    }
    variant_columns = {
        "spellings": "companyname",
        "countries": "country",
        "cities": "city",
    }
    member_stats = customers.candidates.groupBy("company_norm").agg(
        F.count("*").alias("records"),
        *(count.alias(name) for name, count in source_counts.items()),
        *(
            F.count_distinct(column).alias(name)
            for name, column in variant_columns.items()
        ),
    )
    merged = customers.table.join(
        member_stats.filter(F.col("records") > 1), "company_norm"
    )
    survivor_columns = (
        F.col("source").alias("kept_source"),
        F.col("customerid").alias("kept_id"),
    )
    return merged.select(
        "customer_key",
        "company_norm",
        *survivor_columns,
        *source_counts,
        *variant_columns,
    )


def build_golden_records(customers: DimensionBuilder) -> DataFrame:
    """Return each named member's surviving record, backfilling nulls from the top-ranked duplicate with a value."""
    record = customers.dimension.ranked_record
    best_values = customers.candidates.groupBy("company_norm").agg(
        F.min(record).alias("survivor"),
        *(
            F.min(F.when(F.col(field).isNotNull(), record))[field].alias(field)
            for field in BACKFILL_COLUMNS
        ),
    )
    num_filled = sum(
        (F.isnull(f"survivor.{field}") & F.col(field).isNotNull()).cast("int")
        for field in BACKFILL_COLUMNS
    )
    golden = best_values.select(
        "company_norm",
        "survivor.companyname",
        *BACKFILL_COLUMNS,
        num_filled.alias("filled_fields"),
    )
    return customers.with_keys(golden).filter(F.col("company_norm") != "")
