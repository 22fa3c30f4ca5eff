"""Transform the raw CSV exports of the `access` system into its three staged tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import MissingColumnError, MissingTableError
from orderloom.plans.extract import WAREHOUSE_INPUTS
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import read_export
from orderloom.sources.layers import TableStats, Layer
from orderloom.sources.tables import create_small_dataframe
from orderloom.warehouse.staging import STAGING_FUNCTIONS
from orderloom.warehouse.systems import ACCESS

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "table_name string, status string, row_count bigint, min_year int, max_year int"
)


def staged_name(table: str) -> str:
    """Return the table's name in the staged layer."""
    return f"{table}_norm"


def stage_access(spark: SparkSession, raw_folder: str, staged_folder: str) -> DataFrame:
    """Stage Customers.csv, Employees.csv and Orders.csv, replacing earlier tables, and return the status of each.

    A table whose file or required column is missing is reported as failed and does not stop the others. Any other
    failure, such as a full disk, is not an input error and fails the job.
    """
    raw_layer = Layer(spark, raw_folder)
    staged_layer = Layer(spark, staged_folder)

    def stage_table(table: str) -> tuple[str, TableStats]:
        name = staged_name(table)
        try:
            df = STAGING_FUNCTIONS[table](
                read_export(
                    spark,
                    raw_layer.require(f"{WAREHOUSE_INPUTS[table]}.csv"),
                    f"{ACCESS}_{table}",
                )
            )
        except (MissingTableError, MissingColumnError) as error:
            log.warning("Table '%s' was not staged: %s", name, error)
            return name, TableStats()
        return name, staged_layer.write(name, df)

    with staged_layer.rewriting() as table_stats:
        table_stats.update(run_concurrently(spark, stage_table, STAGING_FUNCTIONS))
    report = [
        (name, "failed" if stats.row_count is None else "ok", *stats)
        for name, stats in table_stats.items()
    ]
    return create_small_dataframe(spark, report, REPORT_SCHEMA)
