"""Cache intermediate warehouse tables between refreshes, invalidating each when its input files change."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.groups import union_all
from orderloom.plans.extract import WAREHOUSE_INPUTS
from orderloom.plans.refresh import read_stored_sources
from orderloom.plans.stage import staged_name
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.layers import Layer
from orderloom.sources.line_files import LINE_FILE_NAMES
from orderloom.sources.versioned import VersionedTable
from orderloom.warehouse.conform import Source, conform_lines
from orderloom.warehouse.dimensions import (
    CUSTOMERS,
    EMPLOYEES,
    Dimension,
    DimensionBuilder,
    KeyMode,
)
from orderloom.warehouse.facts import aggregate_order_lines
from orderloom.warehouse.star import LiveStar
from orderloom.warehouse.systems import SQL


@dataclass(frozen=True)
class TableCache:
    """A folder of cached tables, each stored with its input state. If `reuse` is False, all tables are recomputed."""

    spark: SparkSession
    folder: str
    reuse: bool = True

    def state_of(self, paths: list[str]) -> list[str]:
        """Return a cache key that changes whenever the files at `paths` change. Call this before reading them."""
        return [*paths, files.fingerprint(self.spark, paths)] if paths else []

    def table(
        self, name: str, input_state: list[str], build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the cached table for `input_state`, building and storing it on a cache miss."""
        table = VersionedTable(self.spark, f"{self.folder}/{name}")
        version = table.current()
        if not (self.reuse and version and version.notes["inputs"] == input_state):
            table.replace(build_df(), inputs=input_state)
        return table.read()


class CachedDimensionBuild(DimensionBuilder):
    """A dimension builder that recomputes members and ids only if the files at `paths` have changed."""

    def __init__(
        self,
        dimension: Dimension,
        sources: Sequence[Source],
        kept: TableCache,
        paths: list[str],
    ):
        super().__init__(dimension, sources)
        self.kept = kept
        self.state = kept.state_of(paths)

    @cached_property
    def table(self) -> DataFrame:
        return self.kept.table(
            self.dimension.feed, self.state, lambda: self.with_keys(self.members)
        )

    def identities(self, mode: KeyMode = KeyMode.SOURCE) -> DataFrame:
        return self.kept.table(
            f"{self.dimension.feed}_{mode.value}_ids",
            self.state,
            partial(super().identities, mode),
        )


class CachedStar(LiveStar):
    """A star schema built from the raw and staged layers, with cached dimensions and per-source order revenue."""

    def __init__(
        self,
        kept: TableCache,
        raw_folder: str,
        staged_folder: str,
        key_mode: KeyMode = KeyMode.SOURCE,
    ):
        super().__init__(
            kept.spark,
            read_stored_sources(kept.spark, raw_folder, staged_folder),
            key_mode,
        )
        self.kept = kept
        self.raw_folder = raw_folder
        raw_layer = Layer(self.spark, f"{raw_folder}/{SQL}")
        staged_layer = Layer(self.spark, staged_folder)

        def create_builder(dimension: Dimension) -> CachedDimensionBuild:
            feed = dimension.feed
            paths = [
                raw_layer.require(f"{WAREHOUSE_INPUTS[feed]}.csv"),
                staged_layer.require(staged_name(feed)),
            ]
            return CachedDimensionBuild(dimension, self.sources, kept, paths)

        self.employees, self.customers = run_concurrently(
            self.spark, create_builder, [EMPLOYEES, CUSTOMERS]
        )

    @cached_property
    def order_revenue(self) -> DataFrame:
        return union_all(run_concurrently(self.spark, self._revenue_of, self.sources))

    def _revenue_of(self, source: Source) -> DataFrame:
        raw_layer = Layer(self.spark, f"{self.raw_folder}/{source.name}")
        line_file = raw_layer.find(*LINE_FILE_NAMES)
        input_state = self.kept.state_of(
            [raw_layer.path(line_file)] if line_file else []
        )
        return self.kept.table(
            f"{source.name}_revenue",
            input_state,
            lambda: aggregate_order_lines(conform_lines(source.lines, source.name)),
        )
