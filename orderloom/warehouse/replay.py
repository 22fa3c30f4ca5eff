"""Replay quarantined orders into the fact table once their late-arriving customers or employees are available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.ordering import number_rows
from orderloom.session import run_all, run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.versioned import VersionedTable
from orderloom.warehouse.dimensions import CUSTOMERS, EMPLOYEES, DimensionBuilder
from orderloom.warehouse.facts import FACT_COLUMNS, REJECT_COLUMNS, reject_reason
from orderloom.warehouse.incremental import last_key
from orderloom.warehouse.star import LiveStar

_MEMBER_KEYS = (CUSTOMERS.key, EMPLOYEES.key)


class IncrementalWarehouse:
    """An incrementally maintained warehouse: both dimensions, the fact table and its quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.members = {
            dimension: VersionedTable(
                spark, f"{folder}/{dimension.table}", [dimension.key]
            )
            for dimension in (CUSTOMERS, EMPLOYEES)
        }
        self.fact = VersionedTable(spark, f"{folder}/fact_orders", ["fact_key"])
        self.quarantine = VersionedTable(spark, f"{folder}/fact_rejects")

    def start(self, star: LiveStar) -> None:
        """Run a full load of all four tables from the current source data."""
        facts, rejects = star.fact_and_rejects()
        run_all(
            self.spark,
            lambda: self.members[CUSTOMERS].replace(star.customers.table),
            lambda: self.members[EMPLOYEES].replace(star.employees.table),
            lambda: self.fact.replace(facts),
            lambda: self.quarantine.replace(rejects),
        )

    def replay(self, star: LiveStar) -> DataFrame:
        """Insert new dimension members from `star`, retry the quarantined orders, and return the outcome for each.

        Resolved orders have all three keys and a null `reason`; the rest have their current reason and null keys.
        Existing members and facts are unchanged, and source orders and lines are not read. The outcome is written
        before the merge into the fact table, so a replay interrupted after that is completed by the next one.
        """
        self._settle_quarantine()
        version = self.quarantine.require()
        lookups = run_concurrently(
            self.spark, self._admit, [star.customers, star.employees]
        )
        retried = look_up(self.quarantine.read(version), *lookups).withColumn(
            "reason", reject_reason(*_MEMBER_KEYS)
        )
        retried = materialize(retried, "retried")

        max_key = last_key(self.fact)
        resolved = star.numbered(retried.filter(F.isnull("reason")), max_key)
        result = resolved.unionByName(
            retried.dropna(subset="reason").drop(*_MEMBER_KEYS),
            allowMissingColumns=True,
        )
        result.select(*REJECT_COLUMNS, "fact_key", *_MEMBER_KEYS).write.parquet(
            self._path(version.number), "overwrite"
        )
        facts = resolved.select("fact_key", *FACT_COLUMNS)
        self.fact.merge(
            facts, last_key=max_key + facts.count(), replayed=version.number
        )
        self._settle_quarantine()
        return self.spark.read.parquet(self._path(version.number))

    def _admit(self, builder: DimensionBuilder) -> Lookup:
        """Insert new members with the next surrogate keys, and return the lookup from source ids to stored keys."""
        dim = builder.dimension
        table = self.members[builder.dimension]
        max_key = last_key(table)
        new_members = builder.members.join(table.read(), dim.match, "left_anti").select(
            *dim.member_columns
        )
        new_members = number_rows(new_members, dim.key, [dim.match], max_key)
        if count := new_members.count():
            table.merge(new_members, last_key=max_key + count)
        return builder.lookup([dim.key], how="left", members=table.read())

    def _settle_quarantine(self) -> None:
        """Remove resolved orders from the quarantine table if they have been merged into the fact table."""
        quarantine_version = self.quarantine.require().number
        if self.fact.require().notes.get("replayed") == quarantine_version:
            result = self.spark.read.parquet(self._path(quarantine_version))
            self.quarantine.replace(
                result.dropna(subset="reason").select(*REJECT_COLUMNS)
            )

    def _path(self, quarantine_version: int) -> str:
        return f"{self.folder}/replays/{quarantine_version:08d}"
