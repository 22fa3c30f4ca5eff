"""Publish KPI summaries and chart datasets from the stored warehouse."""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import EmptyWarehouseError, InputError
from orderloom.functions.numbers import MONEY
from orderloom.operators.groups import union_all
from orderloom.reports import dashboard, kpis
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.layers import TableStats, Layer
from orderloom.sources.tables import create_small_dataframe
from orderloom.warehouse.star import StoredStar

log = logging.getLogger(__name__)

_MEASURES_SCHEMA = f"total_orders bigint, delivered bigint, total_revenue {MONEY}, not_delivered bigint"
# The schema of each KPI summary file.
SUMMARY_SCHEMAS = {
    "global_kpis": f"total_orders bigint, delivered bigint, not_delivered bigint, total_revenue {MONEY}, "
    "delivered_rate double",
    "orders_by_country": f"country string, {_MEASURES_SCHEMA}",
    "orders_by_employee": f"emp_norm string, {_MEASURES_SCHEMA}",
    "orders_by_month": f"period string, {_MEASURES_SCHEMA}",
}
DATASET_REPORT_SCHEMA = (
    f"dataset string, row_count bigint, total_revenue {MONEY}, total_orders bigint"
)


def _replace_csv_files(
    layer: Layer, names: Iterable[str], get_table: Callable[[str], DataFrame]
) -> dict[str, int]:
    def write_table(name: str) -> tuple[str, TableStats]:
        return f"{name}.csv", TableStats(
            write_csv(get_table(name), layer.path(f"{name}.csv"))
        )

    with layer.rewriting() as table_stats:
        table_stats.update(run_concurrently(layer.spark, write_table, names))
    return {name: stats.row_count for name, stats in table_stats.items()}


def publish_as_csv(
    spark: SparkSession, layer_folder: str, csv_folder: str
) -> dict[str, int]:
    """Copy the staged, warehouse or dashboard tables to CSV for tools that need it, and return their row counts."""
    if csv_folder.rstrip("/") == layer_folder.rstrip("/"):
        raise InputError("The CSV copy needs a folder of its own")
    tables = Layer(spark, layer_folder).read_all()
    return _replace_csv_files(Layer(spark, csv_folder), tables, tables.get)


def read_summary(spark: SparkSession, summary_folder: str, name: str) -> DataFrame:
    """Read a published KPI summary using its schema from `SUMMARY_SCHEMAS`."""
    return read_csv(
        spark,
        Layer(spark, summary_folder).require(f"{name}.csv"),
        SUMMARY_SCHEMAS[name],
    )


def read_all_summaries(spark: SparkSession, summary_folder: str) -> DataFrame:
    """Union all published KPI summaries into one DataFrame, keyed by `summary` and `group_value`."""
    groups = {
        "global": ("global_kpis", F.lit("all")),
        "country": ("orders_by_country", F.col("country")),
        "employee": ("orders_by_employee", F.col("emp_norm")),
        "month": ("orders_by_month", F.col("period")),
    }
    measures = ("total_orders", "delivered", "total_revenue", "not_delivered")

    def read_with_common_schema(summary: str) -> DataFrame:
        name, group_value = groups[summary]
        summary_df = read_summary(spark, summary_folder, name)
        return summary_df.select(
            F.lit(summary).alias("summary"), group_value.alias("group_value"), *measures
        )

    return union_all(run_concurrently(spark, read_with_common_schema, groups))


def publish_kpis(
    spark: SparkSession, warehouse_folder: str, summary_folder: str
) -> DataFrame:
    """Write the global, country, employee and month KPIs over all stored fact rows, and return the global row."""
    star = StoredStar.read(spark, warehouse_folder).subtotals(
        ["period"], ["country"], ["emp_norm"]
    )
    summary_builders = {
        "global_kpis": kpis.overall,
        "orders_by_country": kpis.by_country,
        "orders_by_employee": kpis.by_employee,
        "orders_by_month": kpis.by_month,
    }
    _replace_csv_files(
        Layer(spark, summary_folder),
        summary_builders,
        lambda name: summary_builders[name](star),
    )
    return read_summary(spark, summary_folder, "global_kpis")


def _observe_dataset_metrics(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach an observation that collects the row count, total revenue and total orders during the write."""

    def build_sum_expr(*candidates: str) -> str:
        return next(
            (f"sum({column})" for column in candidates if column in df.columns), "NULL"
        )

    revenue = build_sum_expr("revenue", "total_revenue")
    orders = build_sum_expr("orders", "order_count")
    metrics = {
        "row_count": "count(*)",
        "total_revenue": revenue,
        "total_orders": orders,
    }
    return df.observe(
        observation, *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    )


def publish_dashboard(
    spark: SparkSession, warehouse_folder: str, dashboard_folder: str
) -> DataFrame:
    """Write the five dashboard datasets, and return the row count and totals of each.

    Fact rows with a missing dimension member are excluded. If there are no facts, no dataset is written, the result
    is empty, and datasets from earlier runs are no longer considered part of the layer.
    """
    stored_star = StoredStar.read(spark, warehouse_folder, keep_dangling=False)
    layer = Layer(spark, dashboard_folder)
    star = stored_star.subtotals([*dashboard.POINT_COLUMNS, "source", "country"])
    log.info(
        "Loaded %(orders)d orders from %(first_year)s to %(last_year)s", star.loaded
    )
    if not star.loaded["orders"]:
        if files.exists(spark, dashboard_folder):
            layer.replace_tables({})
        return create_small_dataframe(spark, [], DATASET_REPORT_SCHEMA)
    dataset_builders = {
        "sales_by_year_client_employee": dashboard.sales_by_year_client_employee,
        "revenue_by_year": lambda totals: dashboard.revenue_by(totals, "year"),
        "top_employees": dashboard.top_employees,
        "delivery_status_share": dashboard.delivery_status_share,
        "top_countries": dashboard.top_countries,
    }
    observations = {name: Observation() for name in dataset_builders}

    def build_dataset(name: str) -> DataFrame:
        return _observe_dataset_metrics(
            dataset_builders[name](star), observations[name]
        )

    layer.replace_tables(
        {name: partial(build_dataset, name) for name in dataset_builders}
    )
    return create_small_dataframe(
        spark,
        [(name, *obs.get.values()) for name, obs in observations.items()],
        DATASET_REPORT_SCHEMA,
    )


def publish_analyst_report(
    spark: SparkSession, warehouse_folder: str, report_folder: str
) -> dict[str, DataFrame]:
    """Write and return the analyst report datasets. Fails if no fact row matches both a customer and an employee."""
    stored_star = StoredStar.read(spark, warehouse_folder, keep_dangling=False)
    star = stored_star.subtotals(["year", "employee", "status", "country"])
    if not star.loaded["orders"]:
        raise EmptyWarehouseError(
            f"The warehouse at {warehouse_folder} holds no orders to report on"
        )
    datasets = {
        "preview": dashboard.preview(stored_star),
        "sales_by_year_employee": dashboard.sales_by_year_employee(star),
        "revenue_by_year": dashboard.revenue_by(star, "year"),
        "delivery_status_share": dashboard.delivery_status_share(star),
        "rankings": dashboard.ranking_panels(star),
    }
    report_layer = Layer(spark, report_folder)
    report_layer.replace_tables(datasets)
    return report_layer.read_all()
