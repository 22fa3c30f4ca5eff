"""Materialize intermediate tables in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.session import shuffle_partitions
from orderloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CHECKPOINT_CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"
_RUN_ID = uuid.uuid4().hex


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted on exit if checkpoint cleanup is enabled."""
    run_folder = f"{_get_checkpoint_dir(spark)}/orderloom-{_RUN_ID}"
    if spark.conf.get(CHECKPOINT_CLEANUP_SETTING, "false").lower() == "true":
        files.create_temporary_folder(spark, run_folder)
    return f"{run_folder}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, plain: bool = False) -> DataFrame:
    """Write `rows` to Parquet and read them back, computing them once and truncating their lineage.

    Unlike a checkpoint, Parquet gives downstream steps column pruning and accurate size statistics. Set `plain`
    to disable dictionary encoding for tables that are mostly IDs, where it costs time and saves little space.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    (
        rows.write.option("parquet.enable.dictionary", False) if plain else rows.write
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, label: str, plain: bool = False, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    materialized_df = materialize(observed_df, label, plain)
    return materialized_df, observation.get


def materialize_bucketed(
    rows: DataFrame, label: str, join_keys: Sequence[str]
) -> DataFrame:
    """Materialize `rows` bucketed and sorted by `join_keys`, so a join on those keys shuffles only the other side."""
    spark = rows.sparkSession
    table_name = f"orderloom_{uuid.uuid4().hex}"
    num_buckets = shuffle_partitions(spark)
    writer = (
        rows.repartition(num_buckets, *join_keys)
        .write.bucketBy(num_buckets, *join_keys)
        .sortBy(*join_keys)
    )
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, label))
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog table. The plan now has the bucket spec, and dropping the table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
