"""A round-trip query to check that CSV transfer between layers is lossless."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.csv_files import read_csv_text, write_csv
from orderloom.sources.scratch import scratch_path
from orderloom.sources.tables import read_table


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write `access_customers`, the table with the most string edge cases, to CSV and read it back."""
    path = scratch_path(spark, "access_customers")
    write_csv(read_table(spark, folder, "access_customers"), path)
    return read_csv_text(spark, path)
