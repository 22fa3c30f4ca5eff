"""Versioned Parquet tables that support atomic upserts without a table format such as Delta or Iceberg.

Each write goes to a new numbered folder and is committed by its marker file, so an interrupted write is never visible
and the next write overwrites it. A merge writes only the changed rows; reads apply them to the base files
(merge-on-read).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.errors import MissingTableError
from orderloom.operators.joins import build_key_prefilter
from orderloom.sources import files
from orderloom.sources.scratch import materialize

DELETED_COLUMN = "_deleted"
MARKER_FILE = "_version.json"
# Compaction rewrites a file if its ratio of changed rows reaches the threshold or its fill ratio is below the minimum.
STALE_RATIO_THRESHOLD = 0.1
MIN_FILL_RATIO = 0.25

ScanFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A committed table version, with writer-supplied metadata in `notes`.

    `origin` is the version number of the last full overwrite, and `base` that of the last overwrite or compaction.
    For a compaction, `kept` lists the existing files that were retained without being rewritten.
    """

    number: int
    base: int
    origin: int
    schema: dict
    notes: dict = field(default_factory=dict)
    kept: Sequence[str] = ()


@dataclass
class VersionedTable:
    """A single-writer table that supports merges if it has a unique, non-null `key`, and appends otherwise.

    Compaction runs every `compact_after` writes to keep reads cheap. It rewrites only small or heavily changed files,
    in key ranges of up to `rows_per_file` rows; changes to other files are deferred to a single folder.
    Files are never deleted: `superseded` lists the folders that can be expired.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = ()
    compact_after: int = 20
    rows_per_file: int = 1_000_000
    _last_seen: Version | None = field(default=None, init=False, repr=False)

    def current(self) -> Version | None:
        """Return the latest committed version, if any.

        A long-running stream creates many versions, so the version folders are listed only once.
        """
        if self._last_seen is None:
            numbers = sorted(
                int(name)
                for name in files.list_names(self.spark, self.folder)
                if name.isdigit()
            )
            self._last_seen = next(
                filter(None, map(self.version, reversed(numbers))), None
            )
        while self._last_seen and (
            next_version := self.version(self._last_seen.number + 1)
        ):
            self._last_seen = next_version
        return self._last_seen

    def version(self, number: int) -> Version | None:
        """Return the version with the given number, or None if it has not been committed."""
        marker = files.read_marker(self.spark, f"{self._path(number)}/{MARKER_FILE}")
        return Version(**{"origin": marker["base"], **marker}) if marker else None

    def require(self) -> Version:
        """Return the latest committed version, or raise `MissingTableError` if there is none."""
        version = self.current()
        if version is None:
            raise MissingTableError(f"No table has been stored at {self.folder}")
        return version

    def read(
        self, version: Version | None = None, narrow: ScanFilter = lambda rows: rows
    ) -> DataFrame:
        """Read a snapshot as of `version`, which defaults to the latest. Later writes do not affect the result.

        `narrow` filters rows before any shuffle. It must only use columns that are immutable for a given key.
        """
        version = version or self.require()
        base_paths = self._settled_paths(version)
        delta_paths = self._recent_paths(version)
        if not self.key or not delta_paths:
            return narrow(self._scan(version, base_paths + delta_paths))
        return self._overlaid(
            narrow(self._scan(version, base_paths)),
            self._changes(version, delta_paths, narrow),
        )

    def difference(
        self, earlier: Version, later: Version
    ) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the rows that may have changed between two versions."""
        if earlier.origin != later.origin:
            return self.read(earlier), self.read(later)
        merge_versions = set(range(earlier.number + 1, later.number + 1))
        base = later.base
        while base in merge_versions:
            merge_versions.remove(base)
            base = self.version(base - 1).base
        changes = self._changes(
            later, [self._path(number) for number in sorted(merge_versions)]
        )
        return self.read(earlier, build_key_prefilter(changes, self.key)), _upserts(
            changes
        )

    def superseded(self) -> list[str]:
        """List the folders referenced only by older versions. They can be deleted once no reader uses those."""
        version = self.require()
        paths = self._settled_paths(version) + self._recent_paths(version)
        referenced = {
            path.removeprefix(f"{self.folder}/").partition("/")[0] for path in paths
        }
        names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name[:8].isdigit()
        )
        return [
            f"{self.folder}/{name}"
            for name in names
            if name not in referenced and int(name[:8]) < version.base
        ]

    def replace(self, rows: DataFrame, **notes) -> Version:
        """Overwrite the table with `rows`."""
        current = self.current()
        number = current.number + 1 if current else 0
        return self._write(
            rows, Version(number, number, number, rows.schema.jsonValue(), notes)
        )

    def append(self, rows: DataFrame, **notes) -> Version:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError("A table with a key takes merges, not appends")
        current = self.current()
        if current is None:
            return self.replace(rows, **notes)
        return self._compacted(self._write(rows, _next_version(current, notes)))

    def merge(self, changes: DataFrame, **notes) -> Version:
        """Upsert rows by key. A row whose optional `DELETED_COLUMN` is true deletes its key instead."""
        if not self.key:
            raise ValueError("A table without a key takes appends, not merges")
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        current = self.current()
        if current is None:
            return self.replace(_upserts(changes), **notes)
        new_version = _next_version(current, notes)
        return self._compacted(
            self._write(
                changes.withColumn("_version", F.lit(new_version.number)), new_version
            )
        )

    def _compacted(self, version: Version) -> Version:
        """Compact the table if it is due and return the new version; otherwise return `version` unchanged."""
        if version.number - version.base < self.compact_after:
            return version
        number = version.number + 1
        delta_paths = self._recent_paths(version)
        file_path = F.substring_index("_metadata.file_path", "/", -2).alias("_file")
        file_index = self._scan(version, self._settled_paths(version)).select(
            *self.key, file_path
        )
        row_counts = dict(file_index.groupBy("_file").count().collect())
        if self.key:
            changes = self._changes(version, delta_paths)
            changes = materialize(
                changes.join(
                    build_key_prefilter(changes, self.key)(file_index),
                    list(self.key),
                    "left",
                ),
                "changes",
            )
            change_counts = dict(changes.groupBy("_file").count().collect())
        else:
            change_counts = {None: self._scan(version, delta_paths).count()}
        stale_files = [
            name
            for name, row_count in row_counts.items()
            if row_count < MIN_FILL_RATIO * self.rows_per_file
            or change_counts.get(name, 0) >= STALE_RATIO_THRESHOLD * row_count
        ]

        rows = self._scan(version, [f"{self.folder}/{name}" for name in stale_files])
        num_partitions = max(
            math.ceil(
                (sum(map(row_counts.get, stale_files)) + change_counts.get(None, 0))
                / self.rows_per_file
            ),
            1,
        )
        if self.key:
            should_apply = F.isnull("_file") | F.col("_file").isin(stale_files)
            changes.filter(~should_apply).drop("_file").write.mode("overwrite").parquet(
                self._waiting_path(number)
            )
            rows = self._overlaid(rows, changes.filter(should_apply).drop("_file"))
            rows = rows.repartitionByRange(
                num_partitions, *self.key
            ).sortWithinPartitions(*self.key)
        else:
            rows = rows.union(self._scan(version, delta_paths)).repartition(
                num_partitions
            )
        return self._write(
            rows,
            replace(
                version,
                number=number,
                base=number,
                kept=sorted(row_counts.keys() - stale_files),
            ),
        )

    def _scan(self, version: Version, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def _changes(
        self,
        version: Version,
        paths: Sequence[str],
        narrow: ScanFilter = lambda rows: rows,
    ) -> DataFrame:
        """Return the latest change for each key in the given delta folders."""
        schema = (
            StructType.fromJson(version.schema)
            .add(DELETED_COLUMN, "boolean")
            .add("_version", "integer")
        )
        changes = narrow(self.spark.read.schema(schema).parquet(*paths))
        if len(paths) < 2:
            return changes
        return (
            changes.groupBy(*self.key)
            .agg(F.max_by(F.struct("*"), "_version").alias("last"))
            .select("last.*")
        )

    def _overlaid(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            rows.join(changes, list(self.key), "left_anti")
            .select(*rows.columns)
            .unionByName(_upserts(changes))
        )

    def _settled_paths(self, version: Version) -> list[str]:
        retained_files = (
            self.version(version.base).kept if version.base != version.origin else ()
        )
        return [
            self._path(version.base),
            *(f"{self.folder}/{name}" for name in retained_files),
        ]

    def _recent_paths(self, version: Version) -> list[str]:
        deferred_paths = (
            [self._waiting_path(version.base)]
            if self.key and version.base != version.origin
            else []
        )
        return [
            *deferred_paths,
            *map(self._path, range(version.base + 1, version.number + 1)),
        ]

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:08d}"

    def _waiting_path(self, number: int) -> str:
        return f"{self._path(number)}-waiting"

    def _write(self, rows: DataFrame, version: Version) -> Version:
        rows.write.mode("overwrite").option(
            "maxRecordsPerFile", self.rows_per_file
        ).parquet(self._path(version.number))
        files.write_marker(
            self.spark, f"{self._path(version.number)}/{MARKER_FILE}", asdict(version)
        )
        return version


def _upserts(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN, "_version")


def _next_version(version: Version, notes: dict) -> Version:
    return replace(
        version, number=version.number + 1, notes=version.notes | notes, kept=()
    )
