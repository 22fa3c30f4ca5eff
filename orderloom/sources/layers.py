"""Storage layers: folders of tables written by a single job, such as a source's raw exports or the warehouse."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.errors import MissingTableError
from orderloom.session import run_concurrently
from orderloom.sources import files

MANIFEST_FILE = "_manifest.json"
SCHEMA_FILE = "_schema.json"
# Candidate names for a table's order date column.
DATE_COLUMNS = ("orderdate", "date")


class TableStats(NamedTuple):
    """A table's row count (None if the write failed) and its minimum and maximum order year, if any."""

    row_count: int | None = None
    min_year: int | None = None
    max_year: int | None = None


@dataclass(frozen=True)
class Layer:
    """A folder of tables with a manifest that records job completion and per-table statistics.

    A folder without a manifest is treated as externally written and read as is.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table in this layer."""
        return f"{self.folder}/{name}"

    @contextmanager
    def rewriting(self) -> Iterator[dict[str, TableStats]]:
        """Mark the layer incomplete so reads fail during a rewrite. The caller adds table stats to the yielded dict."""
        files.write_marker(self.spark, self.path(MANIFEST_FILE), {"finished": False})
        table_stats: dict[str, TableStats] = {}
        yield table_stats
        manifest = {"finished": True, "stamp": uuid.uuid4().hex, "tables": table_stats}
        files.write_marker(self.spark, self.path(MANIFEST_FILE), manifest)

    def write(self, name: str, rows: DataFrame) -> TableStats:
        """Write a table as Parquet in overwrite mode and return the statistics observed during the write."""
        observation = Observation()
        metrics = [F.count("*").alias("row_count")]
        if date_column := next(
            (column for column in DATE_COLUMNS if column in rows.columns), None
        ):
            metrics += [
                F.year(F.min(date_column)).alias("min_year"),
                F.year(F.max(date_column)).alias("max_year"),
            ]
        rows.observe(observation, *metrics).write.mode("overwrite").parquet(
            self.path(name)
        )
        files.write_marker(
            self.spark, f"{self.path(name)}/{SCHEMA_FILE}", rows.schema.jsonValue()
        )
        return TableStats(**observation.get)

    def replace_tables(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        """Replace the layer's tables, writing them concurrently. Callables are also evaluated concurrently."""

        def write_table(name: str) -> tuple[str, TableStats]:
            return name, self.write(
                name, tables[name]() if callable(tables[name]) else tables[name]
            )

        with self.rewriting() as table_stats:
            table_stats.update(run_concurrently(self.spark, write_table, tables))

    def read(self, name: str) -> DataFrame:
        """Read a table, using the schema file saved by `write`, if present, to avoid a schema inference job."""
        path = self.require(name)
        schema = files.read_marker(self.spark, f"{path}/{SCHEMA_FILE}")
        return (
            self.spark.read.schema(StructType.fromJson(schema))
            if schema
            else self.spark.read
        ).parquet(path)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables written by the last run, keyed by name."""
        table_stats = self.figures()
        if not table_stats:
            raise MissingTableError(f"No tables have been stored in {self.folder}")
        return {name: self.read(name) for name in table_stats}

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(name)

    def figures(self) -> dict[str, TableStats] | None:
        """Return the last run's table statistics, or None if there is no manifest. Raise if that run did not finish."""
        manifest = files.read_marker(self.spark, self.path(MANIFEST_FILE))
        if manifest is None:
            return None
        if "tables" not in manifest:
            raise MissingTableError(
                f"{self.folder} is half written; run the job that writes it again"
            )
        return {name: TableStats(*stats) for name, stats in manifest["tables"].items()}

    def find(self, *candidates: str) -> str | None:
        """Return the stored name of the first candidate found in the layer, matching case-insensitively."""
        table_stats = self.figures()
        names = (
            files.list_names(self.spark, self.folder)
            if table_stats is None
            else sorted(table_stats)
        )
        match = next(
            (
                name
                for candidate in candidates
                for name in names
                if name.lower() == candidate.lower()
            ),
            None,
        )
        if match and table_stats and table_stats[match].row_count is None:
            raise MissingTableError(
                f"Table '{match}' failed when {self.folder} was last written"
            )
        return match

    def require(self, name: str) -> str:
        """Return a table's path, raising `MissingTableError` if it does not exist."""
        match = self.find(name)
        if match is None or not files.exists(self.spark, self.path(match)):
            raise MissingTableError(f"Table '{name}' was not found in {self.folder}")
        return self.path(match)

    def stamp(self) -> str | None:
        """Return a version ID that changes whenever the layer's content does, or None if a write is incomplete."""
        manifest = files.read_marker(self.spark, self.path(MANIFEST_FILE))
        if manifest is not None:
            return manifest["stamp"] if "tables" in manifest else None
        return files.fingerprint(self.spark, [self.folder])
