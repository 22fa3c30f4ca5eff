"""Extract every user table of the order systems into one raw CSV folder per system."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import TABLE_FAILURES, MissingTableError
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.csv_files import with_export_headers, write_csv
from orderloom.sources.layers import TableStats, Layer
from orderloom.sources.tables import read_table, create_small_dataframe, table_path
from orderloom.warehouse.systems import ACCESS, SQL

log = logging.getLogger(__name__)

# The tables that the warehouse is built from, with their names in both systems.
WAREHOUSE_INPUTS = {
    "customers": "Customers",
    "employees": "Employees",
    "orders": "Orders",
    "order_details": "Order Details",
}
DATA_TABLES = {
    f"{system}_{table}" for system in (SQL, ACCESS) for table in WAREHOUSE_INPUTS
} | {"sql_products"}
REPORT_SCHEMA = "source_system string, table_name string, file_name string, status string, row_count bigint"


class OrderSystem(Protocol):
    """Interface for a source that can list and read tables, such as a `Database` or an `ExportedSystem`."""

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return the `table_name` and `table_type` of every object, or just the `table_name` of every table."""

    def scan(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all rows of a table."""


@dataclass(frozen=True)
class ExportedSystem:
    """An order system backed by a folder of Parquet exports.

    Each entry in `objects` is a tuple of table name, table type and export name (None if there is no export).
    """

    folder: str
    objects: Sequence[tuple[str, str, str | None]]

    @classmethod
    def listed_in_catalog(
        cls, spark: SparkSession, folder: str, system: str
    ) -> "ExportedSystem":
        """Create the system from its entries in the folder's `source_catalog`."""
        catalog_df = read_table(spark, folder, "source_catalog").filter(
            F.col("source_system") == system
        )
        return cls(
            folder, catalog_df.select("table_name", "table_type", "held_in").collect()
        )

    @classmethod
    def warehouse_inputs(
        cls, spark: SparkSession, folder: str, system: str
    ) -> "ExportedSystem":
        """Create the system from its `WAREHOUSE_INPUTS`, omitting the optional order lines if they are missing."""
        table_type = "TABLE" if system == ACCESS else "BASE TABLE"
        objects = {
            table: (name, table_type, f"{system}_{table}")
            for table, name in WAREHOUSE_INPUTS.items()
        }
        if not files.exists(spark, table_path(folder, f"{system}_order_details")):
            del objects["order_details"]
        return cls(folder, list(objects.values()))

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a fingerprint that changes whenever any export changes."""
        return files.fingerprint(
            spark,
            [table_path(self.folder, export) for *_, export in self.objects if export],
        )

    def catalog(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, self.objects, "table_name string, table_type string, held_in string"
        )

    def scan(self, spark: SparkSession, table: str) -> DataFrame:
        export_name = next(export for name, _, export in self.objects if name == table)
        if export_name not in DATA_TABLES:
            raise MissingTableError(f"No export holds the rows of '{table}'")
        return with_export_headers(
            read_table(spark, self.folder, export_name), export_name
        )


def user_tables(catalog: DataFrame, system: str) -> DataFrame:
    """Return the catalog's tables, excluding views and system tables, each with a path-safe `file_name`."""
    name = F.col("table_name")
    if "table_type" in catalog.columns:
        catalog = catalog.filter(
            F.col("table_type") == ("TABLE" if system == ACCESS else "BASE TABLE")
        )
    if system == ACCESS:
        catalog = catalog.filter(~name.startswith("MSys") & ~name.startswith("~"))
    stem = F.trim(F.regexp_replace(name, r"[^\p{L}\p{Nd} _]", ""))
    return catalog.select(name, F.concat(stem, F.lit(".csv")).alias("file_name"))


def _resolve_target_paths(tables: Sequence[Row]) -> dict[str, str]:
    """Map each table to its output path. Colliding file names go into numbered subfolders to avoid overwrites."""
    name_counts: Counter[str] = Counter()
    target_paths = {}
    for table, file_name in sorted(
        tables, key=lambda row: (len(row.table_name), row.table_name)
    ):
        name_counts[file_name.lower()] += 1
        occurrence = name_counts[file_name.lower()]
        target_paths[table] = (
            file_name if occurrence == 1 else f"{occurrence}/{file_name}"
        )
    return target_paths


def _export_system(layer: Layer, name: str, system: OrderSystem) -> list[tuple]:
    spark = layer.spark
    try:
        tables = user_tables(system.catalog(spark), name).collect()
    except TABLE_FAILURES as error:
        log.warning("Source '%s' cannot be listed: %s", name, error)
        return [(name, None, None, "failed", None)]
    target_paths = _resolve_target_paths(tables)

    def export_table(table: str) -> TableStats:
        try:
            return TableStats(
                write_csv(system.scan(spark, table), layer.path(target_paths[table]))
            )
        except TABLE_FAILURES as error:
            log.warning(
                "Table '%s' of source '%s' was not exported: %s", table, name, error
            )
            return TableStats()

    with layer.rewriting() as table_stats:
        table_stats.update(
            zip(
                target_paths.values(),
                run_concurrently(spark, export_table, target_paths),
                strict=True,
            )
        )
    results = [
        (table, file_name, table_stats[target_paths[table]].row_count)
        for table, file_name in tables
    ]
    return [
        (name, table, file_name, "failed" if count is None else "ok", count)
        for table, file_name, count in results
    ]


def snapshot(
    spark: SparkSession, systems: Mapping[str, OrderSystem], raw_folder: str
) -> DataFrame:
    """Export each system's user tables to `raw_folder`/<system>, replacing earlier exports, and return their status.

    A failed table does not stop the others. An unreachable system is reported as one row with a null table name.
    """

    def export(name: str) -> list[tuple]:
        return _export_system(Layer(spark, f"{raw_folder}/{name}"), name, systems[name])

    return create_small_dataframe(
        spark,
        [row for rows in run_concurrently(spark, export, systems) for row in rows],
        REPORT_SCHEMA,
    )
