"""Helpers for folder listings and small marker files on any Hadoop-compatible file system."""

import json
import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of all data files at or under `paths`, without reading contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([path for path in paths if exists(spark, path)])
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def parquet_columns(spark: SparkSession, file: str) -> set[str]:
    """Return a Parquet file's lowercased column names, including partition columns, without running a Spark job."""
    _, hadoop_path = _get_filesystem_and_path(spark, file)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    data_columns = map(schema.getFieldName, range(schema.getFieldCount()))
    return {name.lower() for name in (*data_columns, *re.findall(r"/([^/=]+)=", file))}


def create_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Do nothing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        fs.deleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON marker file, overwriting it if it exists."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON marker file. Return None if it is missing, or an empty dict if a partial write left invalid JSON."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
