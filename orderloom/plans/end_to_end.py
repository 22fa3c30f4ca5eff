"""Resumable end-to-end refresh pipeline.

Each stage reads only the persisted output of earlier stages, and is skipped if its inputs and outputs are unchanged
since it last ran. A rerun therefore resumes an interrupted run, and repeats a completed one only if the exports have
changed. Even then, the warehouse stage rereads order lines, customers and employees only if their own files changed.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import InputError
from orderloom.plans.audit_trail import record_run
from orderloom.plans.extract import ExportedSystem, snapshot
from orderloom.plans.kept import CachedStar, TableCache
from orderloom.plans.publish import publish_dashboard, publish_kpis, read_all_summaries
from orderloom.plans.refresh import refresh_warehouse
from orderloom.plans.stage import stage_access
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.layers import TableStats, Layer
from orderloom.sources.versioned import VersionedTable
from orderloom.warehouse.dimensions import KeyMode
from orderloom.warehouse.systems import ACCESS, SQL

log = logging.getLogger(__name__)

# Stages in execution order. Stages within a step are independent and run concurrently.
STEPS = (("extract",), ("stage",), ("warehouse",), ("kpis", "dashboard"))
STAGE_NAMES = tuple(name for step in STEPS for name in step)


@dataclass(frozen=True)
class Stage:
    """A job, its output layers, and a function that returns the current state of its dependencies.

    A job that reuses cached results from earlier runs also provides `redo`, which does a full rebuild.
    """

    run: Callable[[], object]
    writes: Sequence[Layer]
    depends_on: Callable[[], list]
    redo: Callable[[], object] | None = None


class Refresh:
    """Five-stage pipeline from a folder of Parquet exports to an output folder of layers.

    Without an `input_folder` there is no "extract" stage: the raw CSV files must then be written to raw/sql and
    raw/access in the output folder by `snapshot` or by the systems' own export tools. Every successful run that
    rebuilds the warehouse appends its table statistics to the `audit_trail`.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str | None,
        output_folder: str,
        key_mode: KeyMode = KeyMode.SOURCE,
    ):
        self.spark = spark
        self.output_folder = output_folder
        raw_folder = f"{output_folder}/raw"
        raw_sql = Layer(spark, f"{raw_folder}/{SQL}")
        raw_access = Layer(spark, f"{raw_folder}/{ACCESS}")
        staged = Layer(spark, f"{output_folder}/processed/{ACCESS}")
        warehouse = Layer(spark, f"{output_folder}/warehouse")
        self.summaries = Layer(spark, f"{output_folder}/summaries")
        dashboard = Layer(spark, f"{output_folder}/dashboard")
        self.audit_trail = VersionedTable(spark, f"{output_folder}/audit_trail")

        def get_systems() -> dict[str, ExportedSystem]:
            return {
                name: ExportedSystem.warehouse_inputs(spark, input_folder, name)
                for name in (SQL, ACCESS)
            }

        def build_star(reuse: bool) -> CachedStar:
            return CachedStar(
                TableCache(spark, f"{output_folder}/kept", reuse),
                raw_folder,
                staged.folder,
                key_mode,
            )

        self.stages = {
            "extract": Stage(
                run=lambda: snapshot(spark, get_systems(), raw_folder),
                writes=[raw_sql, raw_access],
                depends_on=lambda: run_concurrently(
                    spark,
                    lambda system: system.fingerprint(spark),
                    get_systems().values(),
                ),
            ),
            "stage": Stage(
                run=lambda: stage_access(spark, raw_access.folder, staged.folder),
                writes=[staged],
                depends_on=lambda: [raw_access.stamp()],
            ),
            "warehouse": Stage(
                run=lambda: refresh_warehouse(build_star(reuse=True), warehouse.folder),
                redo=lambda: refresh_warehouse(
                    build_star(reuse=False), warehouse.folder
                ),
                writes=[warehouse],
                depends_on=lambda: [
                    raw_sql.stamp(),
                    raw_access.stamp(),
                    staged.stamp(),
                    KeyMode(key_mode).value,
                ],
            ),
            "kpis": Stage(
                run=lambda: publish_kpis(
                    spark, warehouse.folder, self.summaries.folder
                ),
                writes=[self.summaries],
                depends_on=lambda: [warehouse.stamp()],
            ),
            "dashboard": Stage(
                run=lambda: publish_dashboard(
                    spark, warehouse.folder, dashboard.folder
                ),
                writes=[dashboard],
                depends_on=lambda: [warehouse.stamp()],
            ),
        }
        if input_folder is None:
            del self.stages["extract"]

    def run(
        self, stages: Sequence[str] | None = None, force: bool = False
    ) -> dict[str, dict[str, int]]:
        """Run the given stages (all by default) and return their row counts. Skip up-to-date stages unless `force`."""
        requested = set(self.stages if stages is None else stages)
        if unknown := requested - set(self.stages):
            raise InputError(
                f"Cannot run {sorted(unknown)}; the stages of this refresh are {list(self.stages)}"
            )
        row_counts = {}
        for step in STEPS:
            names = [name for name in step if name in requested]
            row_counts.update(
                run_concurrently(
                    self.spark, lambda name: (name, self._run_stage(name, force)), names
                )
            )
        if "warehouse" in requested:
            record_run(
                self.audit_trail,
                [*self.stages["stage"].writes, *self.stages["warehouse"].writes],
            )
        return row_counts

    def figures(self, stage: str) -> dict[str, TableStats]:
        """Return row counts and order years for a stage's latest tables, by path relative to the output folder."""
        return {
            layer.path(table).removeprefix(f"{self.output_folder}/"): stats
            for layer in self.stages[stage].writes
            for table, stats in (layer.figures() or {}).items()
        }

    def kpis(self) -> DataFrame:
        """Read the KPIs written by the last run."""
        return read_all_summaries(self.spark, self.summaries.folder)

    def _run_stage(self, name: str, force: bool) -> dict[str, int]:
        stage = self.stages[name]
        marker_path = f"{self.output_folder}/_stages/{name}.json"
        inputs = stage.depends_on()

        def get_state() -> dict:
            return {
                "inputs": inputs,
                "outputs": [layer.stamp() for layer in stage.writes],
            }

        if not force and files.read_marker(self.spark, marker_path) == get_state():
            log.info("Stage '%s' is up to date", name)
            return self._row_counts(name)
        job = stage.redo if force and stage.redo else stage.run
        job()
        row_counts = self._row_counts(name)
        files.write_marker(self.spark, marker_path, get_state())
        log.info("Stage '%s' wrote %s", name, row_counts)
        return row_counts

    def _row_counts(self, name: str) -> dict[str, int]:
        row_counts = {
            table: stats.row_count for table, stats in self.figures(name).items()
        }
        failed = [table for table, row_count in row_counts.items() if row_count is None]
        if failed:
            raise InputError(f"Stage '{name}' could not write {failed}; see the log")
        return row_counts
