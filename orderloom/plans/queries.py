"""Trial runs of the refresh jobs: each reads a folder of Parquet exports and writes its layers to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.numbers import decimals_as_doubles
from orderloom.plans.end_to_end import Refresh
from orderloom.plans.extract import ExportedSystem, snapshot
from orderloom.plans.publish import (
    publish_analyst_report,
    publish_dashboard,
    publish_kpis,
)
from orderloom.plans.refresh import refresh_warehouse
from orderloom.sources.scratch import scratch_path
from orderloom.warehouse.star import LiveStar
from orderloom.warehouse.systems import ACCESS, SQL


def _fresh_warehouse(spark: SparkSession, folder: str) -> str:
    warehouse_folder = scratch_path(spark, "warehouse")
    refresh_warehouse(LiveStar.from_exports(spark, folder), warehouse_folder)
    return warehouse_folder


def database_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Export every user table in the folder's `source_catalog` as CSV, and return the status of each."""
    systems = {
        name: ExportedSystem.listed_in_catalog(spark, folder, name)
        for name in (SQL, ACCESS)
    }
    return snapshot(spark, systems, scratch_path(spark, "raw"))


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four warehouse tables, and return audit metrics for each."""
    star = LiveStar.from_exports(spark, folder)
    return decimals_as_doubles(
        refresh_warehouse(star, scratch_path(spark, "warehouse"))
    )


def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse and its KPI summaries, and return the global KPIs."""
    return decimals_as_doubles(
        publish_kpis(
            spark, _fresh_warehouse(spark, folder), scratch_path(spark, "summaries")
        )
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse and its dashboard datasets, and return the row count and totals of each dataset."""
    warehouse_folder = _fresh_warehouse(spark, folder)
    return decimals_as_doubles(
        publish_dashboard(spark, warehouse_folder, scratch_path(spark, "dashboard"))
    )


def notebook_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse and its analyst report, and return the report's two rankings."""
    return publish_analyst_report(
        spark, _fresh_warehouse(spark, folder), scratch_path(spark, "report")
    )["rankings"]


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five stages, persisting the output of each, and return the published KPIs."""
    pipeline = Refresh(spark, folder, scratch_path(spark, "refresh"))
    pipeline.run()
    return decimals_as_doubles(pipeline.kpis())
