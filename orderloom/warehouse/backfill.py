"""Resumable backfill of the fact table, partitioned by order year so that each year can be reloaded on its own."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.errors import MissingTableError
from orderloom.session import run_concurrently
from orderloom.sources import files

PARTITION_COLUMN = "order_year"
UNDATED_PARTITION = "undated"
MARKER_FILE = "_loaded.json"


@dataclass(frozen=True)
class YearlyBackfill:
    """A backfill with a staging and a target Parquet folder, both partitioned by `order_year`.

    Surrogate keys span all years, so they are assigned once and the facts are staged in `numbered`. Each year is then
    loaded separately into `slices`, reading only its own partition. Both steps are committed by a marker file.
    """

    spark: SparkSession
    folder: str

    def prepare(self, facts: DataFrame) -> None:
        """Stage the facts, overwriting any previously staged data. Loaded partitions are not affected."""
        year = F.coalesce(F.year("date").cast("string"), F.lit(UNDATED_PARTITION))
        writer = (
            facts.withColumn(PARTITION_COLUMN, year)
            .write.partitionBy(PARTITION_COLUMN)
            .option("partitionOverwriteMode", "static")
        )
        writer.mode("overwrite").parquet(f"{self.folder}/numbered")
        files.write_marker(
            self.spark,
            f"{self.folder}/numbered/{MARKER_FILE}",
            facts.schema.jsonValue(),
        )

    def years(self) -> list[str]:
        """List the staged partition values: years as strings, plus `UNDATED_PARTITION` if present."""
        return self._years_in("numbered")

    def loaded_years(self) -> list[str]:
        """List the partitions that finished loading."""
        years = self._years_in("slices")
        return [
            year
            for year in years
            if files.read_marker(
                self.spark, f"{self._path('slices', year)}/{MARKER_FILE}"
            )
        ]

    def load(self, years: Iterable[int | str]) -> None:
        """Overwrite the given years' partitions with the staged facts, leaving other partitions untouched."""
        schema = self._schema()
        staged_years = self.years()

        def load_year(year: str) -> None:
            paths = [self._path("numbered", year)] if year in staged_years else []
            self.spark.read.schema(schema).parquet(*paths).write.mode(
                "overwrite"
            ).parquet(self._path("slices", year))
            files.write_marker(
                self.spark,
                f"{self._path('slices', year)}/{MARKER_FILE}",
                {PARTITION_COLUMN: year},
            )

        run_concurrently(
            self.spark,
            load_year,
            {
                UNDATED_PARTITION if year == UNDATED_PARTITION else str(int(year))
                for year in years
            },
        )

    def resume(self, build_fact: Callable[[], DataFrame]) -> list[str]:
        """Load the missing years and return them. `build_fact` is called only if nothing has been staged."""
        if not files.read_marker(self.spark, f"{self.folder}/numbered/{MARKER_FILE}"):
            self.prepare(build_fact())
        missing_years = sorted(set(self.years()) - set(self.loaded_years()))
        self.load(missing_years)
        return missing_years

    def read(self) -> DataFrame:
        """Read the fully loaded partitions, including `order_year`. Filtering on that column prunes partitions."""
        reader = self.spark.read.schema(self._schema().add(PARTITION_COLUMN, "string"))
        paths = [self._path("slices", year) for year in self.loaded_years()]
        return (
            reader.option("basePath", f"{self.folder}/slices") if paths else reader
        ).parquet(*paths)

    def _schema(self) -> StructType:
        if not (
            schema := files.read_marker(
                self.spark, f"{self.folder}/numbered/{MARKER_FILE}"
            )
        ):
            raise MissingTableError(f"No fact has been prepared in {self.folder}")
        return StructType.fromJson(schema)

    def _years_in(self, subfolder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.folder}/{subfolder}")
        return [
            name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _path(self, subfolder: str, year: str) -> str:
        return f"{self.folder}/{subfolder}/{PARTITION_COLUMN}={year}"
