"""Incremental refresh of the stored monthly KPI summary after late-arriving changes to the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.groups import union_all
from orderloom.sources.scratch import materialize
from orderloom.sources.versioned import DELETED_COLUMN, VersionedTable
from orderloom.warehouse.star import MEASURE_SUMS, StoredStar

# Maps each measure name (prefixed with "old_" or "new_" in the restatement output) to its summary column.
MEASURES = {
    "orders": "total_orders",
    "delivered": "delivered",
    "revenue": "total_revenue",
}


def store_monthly_summary(
    summary_table: VersionedTable, fact_table: VersionedTable
) -> None:
    """Write monthly KPIs to a table keyed by `period`, recording the fact table version they were computed from."""
    version = fact_table.require()
    summary_table.replace(
        StoredStar(fact_table.read(version)).totals("period"),
        fact_version=version.number,
    )


def restate_months(
    summary_table: VersionedTable, fact_table: VersionedTable
) -> DataFrame:
    """Refresh the summary to the current fact table version and return the changed months with old and new values.

    Only changed fact rows are aggregated: their previous values are subtracted and their current values are added.
    """
    version = fact_table.require()
    before, after = fact_table.difference(
        fact_table.version(summary_table.require().notes["fact_version"]), version
    )
    totals = {
        "stored": summary_table.read(),
        "taken out": StoredStar(before).totals("period"),
        "put in": StoredStar(after).totals("period"),
    }
    tagged_totals = union_all(
        df.withColumn("part", F.lit(part)) for part, df in totals.items()
    )
    agg_exprs = []
    for name, column in MEASURES.items():
        sum_fn = MEASURE_SUMS[column]
        value = F.col(column)
        agg_exprs.append(
            sum_fn(F.when(F.col("part") == "stored", value).otherwise(0)).alias(
                f"old_{name}"
            )
        )
        agg_exprs.append(
            sum_fn(F.when(F.col("part") == "taken out", -value).otherwise(value)).alias(
                f"new_{name}"
            )
        )
    has_changed = F.greatest(
        *(F.col(f"old_{name}") != F.col(f"new_{name}") for name in MEASURES)
    )
    changed_months = materialize(
        tagged_totals.groupBy("period").agg(*agg_exprs).filter(has_changed), "restated"
    )

    upserts = changed_months.select(
        "period",
        *(F.col(f"new_{name}").alias(column) for name, column in MEASURES.items()),
        (F.col("new_orders") - F.col("new_delivered")).alias("not_delivered"),
        (F.col("new_orders") == 0).alias(DELETED_COLUMN),
    )
    summary_table.merge(upserts, fact_version=version.number)
    return changed_months
