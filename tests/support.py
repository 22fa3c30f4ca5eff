"""Helpers for building small test tables and comparing results with reference SQL."""

import itertools
import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from orderloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def source_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the source schema. Omitted columns are null; dates and amounts may be strings."""
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[table_name].types
    )
    assert not unknown_columns, unknown_columns

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [None if row.get(name) is None else str(row[name]) for row in rows]
        return pa.array(values, pa.string()).cast(ARROW_TYPES[data_type])

    return pa.table(
        {
            name: build_column(name, data_type)
            for name, data_type in SCHEMAS[table_name].types.items()
        }
    )


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_exports(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write only the given tables as Parquet exports and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(source_table(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset, counting duplicates and ignoring order."""
    return Counter(collect_rows(df))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


# Force small test tables to use the same query plans as large tables.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(owner: object, function: str, at_call: int = 1) -> Iterator[None]:
    """Patch a function to raise `Stop` instead of running on call number `at_call`."""
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == at_call:
            raise Stop
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, inject_failure):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield `read`, `shuffled` and `wrote` row counts for stages run within the context, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                wrote=stage.outputRecords(),
            )


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(value is None, value) for value in row],
    )


def _values_match(a: object, b: object) -> bool:
    return a == b or (
        isinstance(a, float)
        and b is not None
        and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    )


def assert_matches_sql(result: DataFrame, query: str, folder: str) -> None:
    actual = result.toArrow()
    expected = run_sql(query, folder)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)
