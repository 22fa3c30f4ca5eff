"""Runtime helpers for the corpus operators: shipping code to executors and materializing intermediate results."""

import io
import weakref
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import is_broadcastable
from orderloom.sources import files
from orderloom.sources.scratch import materialize, materialize_measured, scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, wherever the application was started."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{scratch_path(spark, package_dir.name)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
    _contexts_with_library.add(context)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job. Use for jobs whose result is materialized or collected."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to shared storage so they survive executor loss, and clean up their shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, label)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` like `store`, and also return the values of the aggregate `metrics`."""
    with freeing_shuffles(rows.sparkSession):
        return materialize_measured(rows, label, **metrics)


def join_document_results(
    documents: DataFrame, results: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `documents` to materialized `results` that have one row per document.

    Small results are broadcast to avoid shuffling the text. Otherwise, a shuffle hash join avoids sorting it.
    """
    return documents.join(
        (
            F.broadcast(results)
            if is_broadcastable(results)
            else results.hint("shuffle_hash")
        ),
        list(on),
        how,
    )
